"""Time rules. Results do not depend on the session time zone.

Local time is Japan wall clock (UTC+9, no daylight saving) held as TIMESTAMP_NTZ.
Instants (TIMESTAMP) are handled through epoch seconds or UTC wall clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

from tagflow.schemas import INVENTORY_TIME_FORMAT, LOCAL_OFFSET_HOURS, READ_TIME_TEXT_FORMAT

# Read timestamps: ISO local time with 'T' and an optional fraction, or the sheet form.
_ISO_READ = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
_SHEET_READ = r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}\z"
# Entry dates: year/month/day with an optional time, one or two digits per field.
_ENTRY_DATE = r"^(\d{4})/(\d{1,2})/(\d{1,2})( (\d{1,2}):(\d{1,2}):(\d{1,2}))?\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_read_time(c: Column | str) -> Column:
    """Local read time from 'yyyy-MM-ddTHH:mm:ss[.fraction]' or 'yyyy/MM/dd HH:mm:ss'.

    The text must match one of the two forms exactly; an impossible date, any other text or
    NULL gives NULL. A matching text is an ISO local time (the sheet form once its slashes
    become dashes), which Spark's own cast reads without a format parser.
    """
    c = _c(c)
    return (F.when(c.rlike(_ISO_READ), c.try_cast("timestamp_ntz"))
             .when(c.rlike(_SHEET_READ), F.translate(c, "/", "-").try_cast("timestamp_ntz")))


def parse_entry_date(c: Column | str) -> Column:
    """Local timestamp of a form date 'yyyy/M/d' or 'yyyy/M/d H:m:s'; NULL for anything else."""
    c = _c(c)

    def g(i: int) -> Column:
        return F.regexp_extract(c, _ENTRY_DATE, i)

    has_time = g(4) != F.lit("")
    hh = F.when(has_time, g(5)).otherwise(F.lit("0")).cast("int")
    mi = F.when(has_time, g(6)).otherwise(F.lit("0")).cast("int")
    ss = F.when(has_time, g(7)).otherwise(F.lit("0")).cast("decimal(16,6)")
    return F.when(c.rlike(_ENTRY_DATE) & (ss < 60), F.try_make_timestamp_ntz(
        g(1).cast("int"), g(2).cast("int"), g(3).cast("int"), hh, mi, ss))


def _utc_text(run_ts: str | dt.datetime) -> str:
    if isinstance(run_ts, dt.datetime):
        if run_ts.tzinfo is not None:
            run_ts = run_ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return run_ts.isoformat(sep=" ")
    return str(run_ts)


def instant(run_ts: str | dt.datetime) -> Column:
    """TIMESTAMP literal for a run time given as UTC text or a datetime (naive means UTC)."""
    return F.lit(_utc_text(run_ts) + "Z").cast("timestamp")


def local_time(run_ts: str | dt.datetime) -> Column:
    """TIMESTAMP_NTZ literal: the run time as local wall clock (UTC plus nine hours)."""
    base = dt.datetime.fromisoformat(_utc_text(run_ts))
    return F.lit((base + dt.timedelta(hours=LOCAL_OFFSET_HOURS)).isoformat(sep=" ")).cast("timestamp_ntz")


def local_date(run_ts: str | dt.datetime) -> Column:
    """DATE literal: the local calendar date of the run."""
    base = dt.datetime.fromisoformat(_utc_text(run_ts))
    return F.lit((base + dt.timedelta(hours=LOCAL_OFFSET_HOURS)).date().isoformat()).cast("date")


def utc_wall(c: Column | str) -> Column:
    """UTC wall clock (TIMESTAMP_NTZ) of an instant column."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), _c(c).cast("timestamp_ntz"))


def local_of_instant(c: Column | str) -> Column:
    """Local wall clock (TIMESTAMP_NTZ) of an instant column."""
    return utc_wall(c) + F.expr(f"INTERVAL {LOCAL_OFFSET_HOURS} HOURS")


def hour_of_instant(c: Column | str) -> Column:
    """An instant truncated to its UTC hour, as TIMESTAMP."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_c(c)) / F.lit(3600)) * F.lit(3600))


def utc_date(c: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.to_date(utc_wall(c))


def inventory_time_text(c: Column | str) -> Column:
    """Local time rendered as the inventory's 'yyyy-MM-dd HH:mm:ss.SSSSSS' text."""
    return F.date_format(_c(c), INVENTORY_TIME_FORMAT)


def read_time_text(c: Column | str) -> Column:
    """Local time rendered as a staged read's 'yyyy-MM-ddTHH:mm:ss.SSSSSS' text."""
    return F.date_format(_c(c), READ_TIME_TEXT_FORMAT)
