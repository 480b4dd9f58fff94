"""The inventory refresh as a restartable stream.

Handheld submissions and picking details arrive as file streams. Every micro-batch runs the full
refresh on the rows that arrived, starting from what the previous batch left, with run_ts = the
batch's trigger time. Every table is a folder of ordinary partitions, state/<table>/batch_id=<n>/:
of a growing table a batch writes the rows it adds, of the others their next state. A batch only
reads partitions below its own and replaces its own, so a batch that is repeated after a crash, or
replayed, leaves the same tables. Its rows in the refresh history are the last thing it writes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagflow.plans.refresh import GROWING, HISTORY, REWRITTEN, refresh_state, write_run
from tagflow.schemas import HANDHELD_SUBMISSIONS, PICKING_DETAILS, TABLES
from tagflow.session import work_dir
from tagflow.sources.tables import scan_table, stored
from tagflow.streaming.sources import stream_table

_STAGING = {"handheld_submissions": HANDHELD_SUBMISSIONS, "picking_details": PICKING_DETAILS}


def state_before(spark: SparkSession, root: str, state_root: str, batch_id: int | None = None
                 ) -> dict[str, DataFrame]:
    """The tables that the batches before `batch_id` (or all complete ones) left.

    Before the first batch these are the tables in `root` with empty staging tables, since staging
    rows arrive through the stream.
    """
    state = refresh_state(spark, root) | {
        name: spark.createDataFrame([], schema) for name, schema in _STAGING.items()}
    folder = state_root.rstrip("/")
    if not stored(spark, f"{folder}/{HISTORY}"):
        return state

    def rows(name: str) -> DataFrame:
        schema = f"{TABLES[name].toDDL()}, batch_id long"
        return spark.read.schema(schema).parquet(f"{folder}/{name}")

    runs = rows(HISTORY).groupBy("batch_id").agg(F.count_if(F.col("status") == "error").alias("errors"))
    runs = runs.filter("errors = 0")
    last = (runs if batch_id is None else runs.filter(F.col("batch_id") < batch_id)).agg(
        F.max("batch_id")).first()[0]
    if last is None:
        return state
    for name in [*GROWING, HISTORY]:
        earlier = rows(name).filter(F.col("batch_id") <= last).drop("batch_id")
        state[name] = state[name].unionByName(earlier)
    for name in REWRITTEN:
        state[name] = scan_table(spark, f"{folder}/{name}/batch_id={last}", TABLES[name])
    return state


def _apply_batch(root: str, state_root: str, run_ts):
    folder = state_root.rstrip("/")

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        started = f"{folder}/run_times/batch_id={batch_id}"
        if not stored(spark, started):  # a repeated batch keeps the time of its first attempt
            now = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ")
            spark.createDataFrame([(str(now),)], "run_ts string").write.parquet(started)
        time = spark.read.parquet(started).first()[0]
        state = state_before(spark, root, folder, batch_id)
        for name, schema in _STAGING.items():
            arrived = (batch.filter(F.col("name") == name)
                       .select(F.from_json("row", schema).alias("r")).select("r.*"))
            state[name] = state[name].unionByName(arrived)
        write_run(spark, state, lambda name: f"{folder}/{name}/batch_id={batch_id}", time)
    return apply


def start_inventory_refresh(spark: SparkSession, root: str, state_root: str, checkpoint: str,
                            run_ts: str | None = None, available_now: bool = True,
                            max_files: int | None = None):
    """Start the stream. With run_ts None each batch uses its trigger time."""
    parts = []
    for name in _STAGING:
        s = stream_table(spark, root, name, max_files)
        parts.append(s.select(F.lit(name).alias("name"), F.to_json(F.struct(*s.columns)).alias("row")))
    w = (parts[0].unionByName(parts[1]).writeStream
         .foreachBatch(_apply_batch(root, state_root, run_ts)).option("checkpointLocation", checkpoint))
    return (w.trigger(availableNow=True) if available_now
            else w.trigger(processingTime="5 minutes")).start()


def latest_tables(spark: SparkSession, root: str, state_root: str) -> dict[str, DataFrame]:
    """The tables after the last complete batch (the initial state when there is none)."""
    return state_before(spark, root, state_root)


def stream_inventory_refresh(spark: SparkSession, root: str, run_ts: str = "2026-07-05 00:00:00") -> DataFrame:
    """Tag inventory after streaming every staged submission through the refresh."""
    base = work_dir(spark, "stream_inventory_refresh")
    q = start_inventory_refresh(spark, root, f"{base}/state", f"{base}/checkpoint", run_ts)
    q.awaitTermination()
    return latest_tables(spark, root, f"{base}/state")["tag_inventory"]
