"""From messages of fixed readers to the tag inventory, so that linen passing a gate is seen there."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from tagflow.functions import present
from tagflow.operators.joins import new_rows_only
from tagflow.operators.prepare import is_valid
from tagflow.plans.common import DEFAULT_RUN_TS, Tables
from tagflow.plans.readers import bridge_reads, ingest_reads, reads_by_id
from tagflow.plans.receiving import apply_stage, stage_log
from tagflow.plans.refresh import appended_rows, log_rows
from tagflow.schemas import READ_LOG
from tagflow.sources.tables import read_table, table_path


@dataclass
class GateRows:
    reads: DataFrame      # staged reads of messages not logged before
    log: DataFrame        # their tag-log rows
    rejected: DataFrame   # (seq, body, reason)


def gate_rows(messages: DataFrame, sites: DataFrame, tag_log: DataFrame) -> GateRows:
    """Reads and tag-log rows of the messages that the tag log does not hold yet.

    A read's id follows from its message and position and becomes its log_id, so messages that
    are delivered or run again add nothing.
    """
    decoded = ingest_reads(messages)
    logged = stage_log(tag_log, "large").select(F.col("log_id").alias("id"))
    reads = new_rows_only(decoded.reads, logged, "id")
    return GateRows(reads, appended_rows(bridge_reads(reads, sites), "large", tag_log),
                    decoded.rejected)


def apply_reader_messages(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Inventory after applying the reads of all messages and the fixed-reader rows still pending."""
    t = Tables(spark, root)
    new = gate_rows(t["reader_messages"], t["reader_sites"], t["tag_log"])
    return apply_stage(t["tag_log"].unionByName(new.log), t["tag_inventory"], t["processed_ledger"],
                       t["skipped_tags"], "receive_large", run_ts, t["applied_rows"]).inventory


def run_reader_messages(spark: SparkSession, root: str, out: str, run_ts=DEFAULT_RUN_TS) -> None:
    """Apply the reader messages in `root` and write the next state of every table to `out`.

    `out` is a new folder. It receives the tag log, inventory, ledger, skip log and applied rows,
    the reader sites, this run's `staged_reads`, and `rejected_messages` with the reason. Put the
    messages that arrive next beside them to go on; messages applied before change nothing.
    """
    t = Tables(spark, root)
    new = gate_rows(t["reader_messages"], t["reader_sites"], t["tag_log"])
    new.reads.write.parquet(table_path(out, "staged_reads"))
    new.rejected.write.parquet(table_path(out, "rejected_messages"))
    _apply_gate_log(spark, t, new.log, out, run_ts)


def staged_gate_rows(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Staged reads that the read log lacks, and tag-log rows of all logged reads without one.

    A read is known by its id; those without one are left out, and one logged or sent twice counts
    once. The new rows have seq values above those of the tag log, rising with the id.
    """
    new = reads_by_id(t["tag_reads"], t["read_log"]).select(*READ_LOG.fieldNames())
    columns = ["read_timestamp", "hardwareKey", "epc"]
    logged = (t["read_log"].unionByName(new).filter(present("id")).groupBy("id")
              .agg(F.min(F.struct(*columns)).alias("read")).select("id", "read.*"))
    in_log = stage_log(t["tag_log"], "large").select(F.col("log_id").alias("id"))
    base = t["tag_log"].agg(F.coalesce(F.max("seq"), F.lit(-1)).cast("bigint")).scalar()
    rows = new_rows_only(logged, in_log, "id").orderBy("id").withColumn(
        "seq", F.monotonically_increasing_id())
    rows = log_rows(bridge_reads(rows, t["reader_sites"]), "large")
    return new, rows.withColumn("seq", F.col("seq") + base + 1)


def apply_staged_reads(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Inventory after the staged reads of all fixed readers went through the read and tag log."""
    t = Tables(spark, root)
    _, rows = staged_gate_rows(t)
    return apply_stage(t["tag_log"].unionByName(rows), t["tag_inventory"], t["processed_ledger"],
                       t["skipped_tags"], "receive_large", run_ts, t["applied_rows"]).inventory


def run_staged_reads(spark: SparkSession, root: str, out: str, run_ts=DEFAULT_RUN_TS) -> None:
    """Carry the staged reads in `root` through the read log and tag log to the inventory.

    `out` is a new folder, which receives the tables that change, the reader sites and
    `staged_reads_summary`: how many reads were logged, applied and rejected.
    """
    t = Tables(spark, root)
    new, rows = staged_gate_rows(t)
    logged, told = Observation(), Observation()
    new.observe(logged, F.count("*").alias("n")).write.parquet(table_path(f"{out}/run", "read_log"))
    t["read_log"].unionByName(read_table(spark, f"{out}/run", "read_log")).write.parquet(
        table_path(out, "read_log"))
    rows.observe(told, F.count_if(is_valid()).alias("applied"), F.count_if(~is_valid()).alias(
        "rejected")).write.parquet(table_path(f"{out}/run", "tag_log"))
    _apply_gate_log(spark, t, read_table(spark, f"{out}/run", "tag_log"), out, run_ts)
    counts = logged.get.get("n", 0), told.get.get("applied", 0), told.get.get("rejected", 0)
    spark.createDataFrame([counts], "logged long, applied long, rejected long").write.parquet(
        table_path(out, "staged_reads_summary"))


def _apply_gate_log(spark: SparkSession, t: Tables, new: DataFrame, out: str, run_ts) -> None:
    t["reader_sites"].write.parquet(table_path(out, "reader_sites"))
    t["tag_log"].unionByName(new).write.parquet(table_path(out, "tag_log"))
    done = apply_stage(read_table(spark, out, "tag_log"), t["tag_inventory"], t["processed_ledger"],
                       t["skipped_tags"], "receive_large", run_ts, t["applied_rows"])
    done.inventory.write.parquet(table_path(out, "tag_inventory"))
    for name, rows in (("processed_ledger", done.ledger), ("skipped_tags", done.skips),
                       ("applied_rows", done.applied)):
        t[name].unionByName(rows).write.parquet(table_path(out, name))
