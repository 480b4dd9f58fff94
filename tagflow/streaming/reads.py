"""Streaming jobs over fixed-reader reads: settled reads, reader activity and TTL dedupe."""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tagflow.functions import parse_read_time, present
from tagflow.plans.common import Tables
from tagflow.plans.reader_reports import dedupe_reads_ttl as dedupe_reads_ttl_batch
from tagflow.streaming.sources import stream_table


def _event_time(df: DataFrame) -> DataFrame:
    """Adds read_time (local, NTZ) and event_ts (the same wall clock as TIMESTAMP, which
    watermarks and time windows require); rows whose time does not parse are dropped."""
    d = df.withColumn("read_time", parse_read_time("read_timestamp")).filter(
        F.col("read_time").isNotNull())
    return d.withColumn("event_ts", F.col("read_time").cast("timestamp"))


def _window_ntz(c: str) -> F.Column:
    return F.col(c).cast("timestamp_ntz")


def build_settled_reads(reads: DataFrame, window: str = "15 minutes",
                        delay: str | None = None) -> DataFrame:
    """Newest read per (reader, tag, window) and the window's read count.

    On a stream, `delay` sets the watermark: a window is emitted once the watermark passes its
    end, and rows arriving later than that are dropped.
    """
    d = _event_time(reads)
    if delay is not None:
        d = d.withWatermark("event_ts", delay)
    g = d.groupBy("hardwareKey", "epc", F.window("event_ts", window).alias("w")).agg(
        F.max(F.struct("read_time", "seq", "id")).alias("_n"), F.count(F.lit(1)).alias("reads"))
    return g.select("hardwareKey", "epc", _window_ntz("w.start").alias("window_start"),
                    _window_ntz("w.end").alias("window_end"), "_n.seq", "_n.id",
                    F.col("_n.read_time").alias("read_time"), "reads")


def build_reader_activity(reads: DataFrame, window: str = "5 minutes",
                          delay: str | None = None) -> DataFrame:
    """Reads, distinct tags and reads without a tag per reader and window.

    Streaming aggregations refuse distinct counts, so on a stream the window's state keeps the
    set of its tags (bounded by the tags one reader sees in one window) and counts it; a
    static DataFrame uses an ordinary distinct count.
    """
    d = _event_time(reads)
    if delay is not None:
        d = d.withWatermark("event_ts", delay)
    tagged = present("epc")
    tag = F.when(tagged, F.col("epc"))
    tags = F.size(F.collect_set(tag)) if reads.isStreaming else F.count_distinct(tag)
    g = d.groupBy("hardwareKey", F.window("event_ts", window).alias("w")).agg(
        F.count(F.lit(1)).alias("reads"), tags.cast("bigint").alias("tags"),
        F.count_if(~tagged).alias("null_epc"))
    return g.select("hardwareKey", _window_ntz("w.start").alias("window_start"),
                    _window_ntz("w.end").alias("window_end"), "reads", "tags", "null_epc")


def settled_reads(spark: SparkSession, root: str) -> DataFrame:
    """Settled reads over the whole table read in one batch, where nothing is late."""
    return build_settled_reads(Tables(spark, root)["tag_reads"])


def stream_reader_activity(spark: SparkSession, root: str) -> DataFrame:
    """Reader activity per five-minute window over the whole table read in one batch."""
    return build_reader_activity(Tables(spark, root)["tag_reads"])


def start_settled_reads(spark: SparkSession, root: str, sink: str, checkpoint: str,
                        delay: str = "15 minutes", available_now: bool = True,
                        max_files: int | None = None):
    """Run settled reads as a stream in append mode: each window is written once it closes."""
    out = build_settled_reads(stream_table(spark, root, "tag_reads", max_files), delay=delay)
    w = (out.writeStream.outputMode("append").format("parquet")
         .option("path", sink).option("checkpointLocation", checkpoint))
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")).start()


def start_reader_activity(spark: SparkSession, root: str, sink: str, checkpoint: str,
                          delay: str = "10 minutes", available_now: bool = True,
                          max_files: int | None = None):
    out = build_reader_activity(stream_table(spark, root, "tag_reads", max_files), delay=delay)
    w = (out.writeStream.outputMode("append").format("parquet")
         .option("path", sink).option("checkpointLocation", checkpoint))
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")).start()


# TTL dedupe ---------------------------------------------------------------------------------

DEDUPE_OUT = "epc string, read_time timestamp_ntz, seq bigint, hardwareKey string"
DEDUPE_STATE = "last_kept long, times array<long>, seqs array<long>, readers array<string>"


def _dedupe_with_state(ttl_us: int):
    """Per tag: keep a read unless the last kept read lies less than ttl before it.

    Reads wait until the watermark has passed them and are then taken in time order, so that one
    that arrives late counts like any other. The state is the last kept read time and the reads
    that still wait. It expires once the watermark is a ttl past the last kept read, because no later
    read can be suppressed by it then. Event times are compared as UTC wall clock, so the session
    time zone must be UTC (as tagflow.session sets it).
    """
    def fn(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, *held = state.get if state.exists else (None, [], [], [])
        reads = list(zip(*held))
        for pdf in [] if state.hasTimedOut else batches:
            times = pdf["read_time"].to_numpy(dtype="datetime64[us]").astype("int64")
            seqs = [None if pd.isna(n) else int(n) for n in pdf["seq"]]
            reads += zip(times.tolist(), seqs, pdf["hardwareKey"].tolist())
        reads.sort(key=lambda r: (r[0], r[1] is None, r[1] or 0))
        passed = state.getCurrentWatermarkMs() * 1000
        keep, wait = [], []
        for read in reads:
            if read[0] > passed:
                wait.append(read)
            elif last is None or read[0] - last >= ttl_us:
                keep.append(read)
                last = read[0]
        until = wait[0][0] if wait else last + ttl_us
        if until > passed:
            state.update((last, *(list(c) for c in zip(*wait))) if wait else (last, [], [], []))
            state.setTimeoutTimestamp(-(-until // 1000))
        elif state.exists:
            state.remove()
        if keep:
            times, seqs, readers = zip(*keep)
            yield pd.DataFrame({"epc": key[0], "read_time": pd.to_datetime(list(times), unit="us"),
                                "seq": pd.array(seqs, "Int64"), "hardwareKey": readers})
    return fn


def build_dedupe_stream(reads: DataFrame, ttl_seconds: int = 60,
                        delay: str = "10 minutes") -> DataFrame:
    """Streaming TTL dedupe with per-tag state.

    A read is written once the watermark, `delay` behind the newest read, has passed it. Reads that
    arrive out of order within the delay give what the batch form gives.
    """
    d = _event_time(reads).filter(present("epc")).withWatermark("event_ts", delay)
    return (d.select("epc", "read_time", "seq", "hardwareKey", "event_ts")
             .groupBy("epc")
             .applyInPandasWithState(_dedupe_with_state(ttl_seconds * 1_000_000),
                                     DEDUPE_OUT, DEDUPE_STATE, "append",
                                     GroupStateTimeout.EventTimeTimeout))


def start_dedupe_reads(spark: SparkSession, root: str, sink: str, checkpoint: str,
                       ttl_seconds: int = 60, available_now: bool = True,
                       max_files: int | None = None):
    out = build_dedupe_stream(stream_table(spark, root, "tag_reads", max_files), ttl_seconds)
    w = (out.writeStream.outputMode("append").format("parquet")
         .option("path", sink).option("checkpointLocation", checkpoint))
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")).start()


dedupe_reads_ttl = dedupe_reads_ttl_batch
