"""Quantity cells of the stock form: whole numbers written as text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from tagflow.functions.text import strip_ws

_FULL_WIDTH_DIGITS = "０１２３４５６７８９"   # U+FF10 to U+FF19
_ASCII_DIGITS = "0123456789"
_WHOLE = r"^[+-]?[0-9]+\z"


def parse_quantity(c: Column | str) -> Column:
    """BIGINT of a cell, or NULL when it is not a whole number.

    The cell is stripped, full-width digits become ASCII, and the rest must be an optional
    sign and digits that fit BIGINT. '1.5', '1,000', '1_000', 'x' and overflow give NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    t = F.translate(strip_ws(c), _FULL_WIDTH_DIGITS, _ASCII_DIGITS)
    return F.when(t.rlike(_WHOLE), t.try_cast("bigint"))


def quantity_or_zero(c: Column | str) -> Column:
    """parse_quantity with blank and unparseable cells counted as 0."""
    return F.coalesce(parse_quantity(c), F.lit(0).cast("bigint"))
