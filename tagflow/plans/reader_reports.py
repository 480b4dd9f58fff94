"""Reports over the fixed-reader reads: activity, sessions, gaps, buffers and estimates.

Read time is the staged read_timestamp parsed as local time; rows whose time does not parse
are left out unless a report says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagflow.functions import parse_read_time, present
from tagflow.operators.bursts import keep_first_of_bursts
from tagflow.operators.sequence import with_previous, with_session_start
from tagflow.plans.common import Tables


def timed_reads(spark: SparkSession, root: str, need_epc: bool = False) -> DataFrame:
    r = Tables(spark, root)["tag_reads"].withColumn("read_time", parse_read_time("read_timestamp"))
    r = r.filter(F.col("read_time").isNotNull())
    return r.filter(present("epc")) if need_epc else r


def tag_buffer(spark: SparkSession, root: str) -> DataFrame:
    """One buffer entry per EPC: first and last read time, reads and readers."""
    r = Tables(spark, root)["tag_reads"].filter(present("epc")).withColumn(
        "read_time", parse_read_time("read_timestamp"))
    return r.groupBy("epc").agg(F.min("read_time").alias("first_read"),
                                F.max("read_time").alias("last_read"),
                                F.count(F.lit(1)).alias("reads"),
                                F.countDistinct("hardwareKey").alias("readers"))


def reader_hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Reads, tags, bursts and the share of the most-read tag per reader and hour.

    Counted first per (reader, hour, epc) so that the busiest tag's count is a second,
    map-side-combined aggregate rather than a sort.
    """
    r = timed_reads(spark, root).withColumn("hour", F.date_trunc("hour", "read_time"))
    per_epc = r.groupBy("hardwareKey", "hour", "epc").agg(F.count(F.lit(1)).alias("n"))
    tagged = present("epc")
    a = per_epc.groupBy("hardwareKey", "hour").agg(
        F.sum("n").cast("bigint").alias("reads"),
        F.count_if(tagged).alias("tags"),
        F.max(F.when(tagged, F.col("n"))).alias("_top"))
    b = r.groupBy("hardwareKey", "hour").agg(F.countDistinct("read_timestamp").alias("bursts"))
    j = a.join(b, ["hardwareKey", "hour"])
    share = F.coalesce(F.col("_top") / F.col("reads"), F.lit(0.0)).cast("double")
    return j.select("hardwareKey", "hour", "reads", "tags", "bursts", share.alias("gate_share"))


def stuck_tag_detection(spark: SparkSession, root: str, threshold: int = 10) -> DataFrame:
    r = timed_reads(spark, root, need_epc=True).withColumn("hour", F.date_trunc("hour", "read_time"))
    g = r.groupBy("hardwareKey", "epc", "hour").agg(
        F.count(F.lit(1)).alias("reads"), F.countDistinct("read_timestamp").alias("bursts"))
    return g.filter(F.col("reads") > F.lit(threshold))


def reads_per_site_day(spark: SparkSession, root: str) -> DataFrame:
    """Reads, tags and readers per warehouse and day; readers located by the site table."""
    r = timed_reads(spark, root)
    sites = Tables(spark, root)["reader_sites"].select(
        F.col("hardwareKey").alias("_hk"), "warehouse_name")
    j = r.join(sites, r["hardwareKey"] == sites["_hk"], "left")
    return j.groupBy("warehouse_name", F.to_date("read_time").alias("day")).agg(
        F.count(F.lit(1)).alias("reads"),
        F.countDistinct(F.when(present("epc"), F.col("epc"))).alias("tags"),
        F.countDistinct("hardwareKey").alias("readers"))


def distinct_tags_per_reader_day_approx(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct tags per reader and day, by one HyperLogLog sketch of 2^lg_k buckets per
    group, merged map-side. The relative error is about 0.8% at the default and smaller still for
    groups far below the number of buckets."""
    r = timed_reads(spark, root, need_epc=True)
    return r.groupBy("hardwareKey", F.to_date("read_time").alias("day")).agg(
        F.count(F.lit(1)).alias("reads"),
        F.hll_sketch_estimate(F.hll_sketch_agg("epc", lg_k)).alias("tags_est"))


def read_burst_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of burst size per reader (a burst: one reader, one
    timestamp text). percentile_approx keeps a mergeable sketch per reader."""
    r = Tables(spark, root)["tag_reads"].filter(F.col("read_timestamp").isNotNull())
    bursts = r.groupBy("hardwareKey", "read_timestamp").agg(F.count(F.lit(1)).alias("size"))
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    g = bursts.groupBy("hardwareKey").agg(F.count(F.lit(1)).alias("bursts"), q.alias("_q"))
    return g.select("hardwareKey", "bursts", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90"),
                    F.col("_q")[2].cast("bigint").alias("p99"))


def reader_silence_gaps(spark: SparkSession, root: str, threshold_hours: float = 2.0) -> DataFrame:
    """Periods longer than the threshold in which a reader sent nothing.

    Distinct read times per reader come from an aggregate; the previous time of each is found
    per (reader, hour) with the hour boundary carried by a per-hour summary.
    """
    times = timed_reads(spark, root).select("hardwareKey", "read_time").distinct()
    d = with_previous(times, ["hardwareKey"], "read_time", "gap_start")
    hours = (F.unix_micros(F.col("read_time").cast("timestamp"))
             - F.unix_micros(F.col("gap_start").cast("timestamp"))) / F.lit(3.6e9)
    out = d.filter(F.col("gap_start").isNotNull()).select(
        "hardwareKey", "gap_start", F.col("read_time").alias("gap_end"),
        hours.cast("double").alias("hours"))
    return out.filter(F.col("hours") > F.lit(float(threshold_hours)))


def read_sessions_by_gap(spark: SparkSession, root: str, gap_minutes: int = 15) -> DataFrame:
    """Sessions of one tag at one reader, split where reads are more than `gap` apart."""
    keys = ["hardwareKey", "epc"]
    r = timed_reads(spark, root, need_epc=True).select(*keys, "read_time", "seq")
    d = with_previous(r, keys, "read_time", "_prev", tiebreak=["seq"])
    starts = F.col("_prev").isNull() | (
        F.col("read_time") > F.col("_prev") + F.expr(f"make_dt_interval(0, 0, {int(gap_minutes)}, 0)"))
    d = with_session_start(d, keys, "read_time", starts, "session_start", tiebreak=["seq"])
    return d.groupBy(*keys, "session_start").agg(
        F.max("read_time").alias("session_end"), F.count(F.lit(1)).alias("reads")).select(
        *keys, "session_start", "session_end", "reads")


def dedupe_reads_ttl(spark: SparkSession, root: str, ttl_seconds: int = 60) -> DataFrame:
    """First read of each burst per tag: a read is kept unless a kept read of the same tag lies
    less than ttl before it. A tag read without a pause for days is decided hour by hour, see
    operators.bursts."""
    r = timed_reads(spark, root, need_epc=True).select("epc", "read_time", "seq", "hardwareKey")
    return keep_first_of_bursts(r, "epc", "read_time", "seq", ttl_seconds)
