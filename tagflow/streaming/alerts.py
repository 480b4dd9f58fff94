"""Streaming skip alerts: rejects of one stage and reason above a threshold within an hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagflow.plans.common import Tables
from tagflow.streaming.sources import stream_table


def build_skip_alerts(skips: DataFrame, threshold: int = 100, delay: str | None = None) -> DataFrame:
    """Hourly tumbling windows on logged_at (aligned to the UTC hour) with more than
    `threshold` rejects of one (log_type, reason)."""
    d = skips if delay is None else skips.withWatermark("logged_at", delay)
    g = d.groupBy(F.window("logged_at", "1 hour").alias("w"), "log_type", "reason").agg(
        F.count(F.lit(1)).alias("skips"))
    return g.filter(F.col("skips") > F.lit(threshold)).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "log_type", "reason", "skips")


def stream_skip_alerts(spark: SparkSession, root: str, threshold: int = 100) -> DataFrame:
    """Alerts over the whole skip log read in one batch."""
    return build_skip_alerts(Tables(spark, root)["skipped_tags"], threshold)


def start_skip_alerts(spark: SparkSession, root: str, sink: str, checkpoint: str,
                      threshold: int = 100, delay: str = "10 minutes", available_now: bool = True):
    """Append-mode alerts: each hour's alert row is written once, when the hour closes."""
    out = build_skip_alerts(stream_table(spark, root, "skipped_tags"), threshold, delay)
    w = (out.writeStream.outputMode("append").format("parquet")
         .option("path", sink).option("checkpointLocation", checkpoint))
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 minutes")).start()
