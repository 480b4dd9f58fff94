"""Identifier rules."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from tagflow.functions.text import present


def fill_id(c: Column | str, prefix: str, seq: Column | str = "seq") -> Column:
    """Keep a usable id; replace a NULL or empty one with prefix + seq in decimal.

    Deriving the id from the row's arrival number makes it stable across retries, so the
    flag written back to staging and the log rows always agree.
    """
    c = F.col(c) if isinstance(c, str) else c
    s = F.col(seq) if isinstance(seq, str) else seq
    return F.when(present(c), c).otherwise(F.concat(F.lit(prefix), s.cast("string")))
