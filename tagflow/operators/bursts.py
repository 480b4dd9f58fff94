"""Keep the first row of each burst, with one long burst of a key spread over many tasks.

A row is kept unless a kept row of its key lies less than a set time before it, so every decision
depends on the one before. Rows are dealt by key and hour. What an hour does to the time of the
last kept row is a short list: for each row that may be the first one kept there, the last one kept
there. These lists, a few numbers for each key and hour, are chained in order per key and tell
where every hour begins. All hours are then decided at the same time.

Within a task there are no loops over rows: each row points to the first one far enough after it,
and pointers are followed by doubling.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

NEVER = np.iinfo(np.int64).min


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple]:
    """Tables that end where the keys change, each with a number for the group of every row."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, table]) if held is not None else table
        group = _groups(held, keys)
        cut = int(np.searchsorted(group, group[-1])) if len(group) else 0
        if cut:
            yield held.slice(0, cut).combine_chunks(), group[:cut]
            held = held.slice(cut)
    if held is not None and held.num_rows:
        yield held.combine_chunks(), _groups(held, keys)


def _groups(table: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.zeros(table.num_rows, dtype=np.int64)
    for key in keys if len(new) else []:
        column = table[key].combine_chunks()
        new[1:] |= np.asarray(pc.not_equal(column[1:], column[:-1]))
    return np.cumsum(new)


def first_from(group: np.ndarray, times: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """For each row the first row of its group at or after the wanted time; len(times) if none.

    Rows are sorted by group and time.
    """
    n = len(times)
    row = np.arange(2 * n)
    order = np.lexsort((row < n, np.r_[times, wanted], np.r_[group, group]))
    before = np.cumsum(order < n)
    found = np.empty(n, dtype=np.int64)
    asked = order >= n
    found[order[asked] - n] = before[asked]
    same = np.r_[group, -1][found] == group
    return np.where(same, found, n)


def reached(starts: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Which rows are met on the way from the starts along the pointers, starts included."""
    n = len(following)
    seen, jump = np.r_[starts, False], np.r_[following, n]
    while (jump < n).any():
        seen[jump[seen]] = True
        jump = jump[jump]
    return seen[:n]


def _firsts(group: np.ndarray) -> np.ndarray:
    return np.r_[True, group[1:] != group[:-1]][:len(group)]


def _micros(column: pa.ChunkedArray) -> np.ndarray:
    return column.cast(pa.timestamp("us")).cast(pa.int64()).to_numpy()


def keep_first_of_bursts(rows: DataFrame, key: str, time: str, tiebreak: str,
                         apart: float) -> DataFrame:
    """Rows of each key that no kept row precedes by less than `apart` seconds.

    Rows are taken by time, equal times by the tiebreak, so one of several equal rows stays. Key
    and time (TIMESTAMP_NTZ) may not be NULL. Returns the columns of rows.
    """
    micros, columns = int(apart * 1_000_000), rows.columns
    if micros <= 0:
        return rows
    hour = F.unix_date(F.to_date(time)).cast("long") * 24 + F.hour(time)
    dealt = rows.withColumn("_hour", hour).repartition(key, "_hour")

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group in whole_groups(batches, [key, "_hour"]):
            times, n = _micros(table[time]), len(group)
            last = first_from(group, times, times + micros)
            last = np.where(last < n, last, np.arange(n))
            while not np.array_equal(last, last[last]):
                last = last[last]
            soon = table["_hour"].to_numpy() * 3_600_000_000 + micros
            entry = np.flatnonzero(_firsts(group) | (np.r_[NEVER, times[:-1]] < soon))
            last, group = last[entry], group[entry]
            ends = np.r_[(last[1:] != last[:-1]) | (group[1:] != group[:-1]), True]
            entry, last = entry[ends], last[ends]
            yield pa.record_batch([table[key].combine_chunks().take(entry),
                                   table["_hour"].combine_chunks().take(entry),
                                   pa.array(times[entry]), pa.array(times[last])],
                                  [key, "_hour", "entry", "last"])

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group in whole_groups(batches, [key]):
            free = table["last"].to_numpy() + micros
            following = first_from(group, table["entry"].to_numpy(), free)
            met = np.flatnonzero(reached(_firsts(group), following))
            since = np.where(_firsts(group[met]), NEVER, np.r_[NEVER, free[met][:-1]])
            yield pa.record_batch([table[key].combine_chunks().take(met),
                                   table["_hour"].combine_chunks().take(met), pa.array(since)],
                                  [key, "_hour", "_since"])

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group in whole_groups(batches, [key, "_hour"]):
            times, since = _micros(table[time]), table["_since"].to_numpy()
            starts = (times >= since) & (_firsts(group) | (np.r_[NEVER, times[:-1]] < since))
            kept = reached(starts, first_from(group, times, times + micros))
            yield from table.select(columns).filter(pa.array(kept)).to_batches()

    kind = rows.schema[key].dataType.simpleString()
    hours = (dealt.select(key, "_hour", time).sortWithinPartitions(key, "_hour", time)
             .mapInArrow(summarise, f"`{key}` {kind}, _hour long, entry long, last long"))
    starts = (hours.repartition(key).sortWithinPartitions(key, "entry")
              .mapInArrow(chain, f"`{key}` {kind}, _hour long, _since long"))
    # Sending the rows to the starts, which lie by key, would put all rows of a key in one task.
    joined = (dealt.join(starts.hint("merge"), [key, "_hour"])
              .sortWithinPartitions(key, "_hour", time, tiebreak))
    return joined.mapInArrow(decide, rows.schema)
