"""Column expressions shared by the jobs: text cleaning, time parsing and quantity rules."""

from tagflow.functions.text import WHITESPACE, blank, norm_name, present, strip_ws, tag_tokens
from tagflow.functions.times import (
    hour_of_instant, instant, local_date, local_of_instant, local_time, parse_entry_date, parse_read_time,
    read_time_text, utc_date, utc_wall, inventory_time_text,
)
from tagflow.functions.quantity import parse_quantity, quantity_or_zero
from tagflow.functions.ids import fill_id

__all__ = [
    "WHITESPACE", "blank", "norm_name", "present", "strip_ws", "tag_tokens",
    "hour_of_instant", "instant", "local_date", "local_of_instant", "local_time", "parse_entry_date",
    "parse_read_time", "read_time_text", "utc_date", "utc_wall", "inventory_time_text",
    "parse_quantity", "quantity_or_zero", "fill_id",
]
