"""Ordered operations per key that stay parallel when one key holds a large share of rows.

A plain window partitioned by the key would put every row of a hot key (the tag lying beside a
gate, or the busiest reader) into one task. Instead rows are ordered within (key, chunk), where
the chunk is the hour of the order column, and what a chunk needs from earlier chunks comes
from a per-chunk summary: one row per key and hour, small enough to window over per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def hour_chunk(t: Column | str) -> Column:
    return F.date_trunc("hour", F.col(t) if isinstance(t, str) else t)


def with_chunk(df: DataFrame, t: str, chunk: str = "_chunk") -> DataFrame:
    return df.withColumn(chunk, hour_chunk(t))


def prior_chunk_max(df: DataFrame, keys: list[str], value: Column, out: str,
                    chunk: str = "_chunk") -> DataFrame:
    """Adds `out`: the maximum of `value` over rows of the same keys in earlier chunks."""
    summary = df.groupBy(*keys, chunk).agg(F.max(value).alias("_cmax"))
    w = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn(out, F.max("_cmax").over(w)).drop("_cmax")
    return df.join(summary, keys + [chunk], "left")


def with_previous(df: DataFrame, keys: list[str], t: str, out: str = "prev",
                  tiebreak: list[str] | None = None) -> DataFrame:
    """Adds `out`: the value of `t` on the previous row of the same keys in (t, tiebreak) order.

    Rows must have non-NULL keys and t. The first row of a chunk takes the latest t of the
    preceding chunks.
    """
    order = [F.col(t)] + [F.col(c) for c in (tiebreak or [])]
    d = with_chunk(df, t)
    w = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    d = d.withColumn("_lag", F.lag(F.col(t)).over(w))
    d = prior_chunk_max(d, keys, F.col(t), "_prior")
    return d.withColumn(out, F.coalesce(F.col("_lag"), F.col("_prior"))).drop("_lag", "_prior", "_chunk")


def with_session_start(df: DataFrame, keys: list[str], t: str, starts: Column,
                       out: str = "session_start", tiebreak: list[str] | None = None) -> DataFrame:
    """Adds `out`: the t of the latest row at or before this one (same keys) where `starts`.

    `starts` must be true on the first row of every key, so each row gets a session.
    """
    order = [F.col(t)] + [F.col(c) for c in (tiebreak or [])]
    d = with_chunk(df.withColumn("_start_t", F.when(starts, F.col(t))), t)
    w = (Window.partitionBy(*keys, "_chunk").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn("_in_chunk", F.max("_start_t").over(w))
    d = prior_chunk_max(d, keys, F.col("_start_t"), "_prior")
    return (d.withColumn(out, F.coalesce(F.col("_in_chunk"), F.col("_prior")))
             .drop("_start_t", "_in_chunk", "_prior", "_chunk"))
