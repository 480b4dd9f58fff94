"""Fixed-reader jobs: message ingest, read sync to the read log, and the gate-log bridge."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tagflow.functions import parse_read_time, present
from tagflow.operators.joins import latest_per_epc, new_rows_only, top_one
from tagflow.operators.prepare import (
    decode_payloads, explode_tag_records, parse_payloads, payload_ok, pending_rows, scope_to,
    to_read_log, to_staged_reads,
)
from tagflow.operators.update import mark_processed
from tagflow.plans.common import DEFAULT_RUN_TS, Tables
from tagflow.schemas import READ_LOG
from tagflow.sources.tables import append_log, other_runs, table_path


@dataclass
class IngestResult:
    reads: DataFrame      # staged reads, one per tag record of an accepted message
    rejected: DataFrame   # (seq, body, reason)


def message_read_id() -> Column:
    """Id of a staged read: derived from the message seq and record position, so it is unique
    per read, 26 characters long like the readers' own ids, and the same on every retry."""
    return F.concat(F.lit("M"), F.lpad(F.col("seq").cast("string"), 19, "0"),
                    F.lpad(F.col("pos").cast("string"), 6, "0"))


def ingest_reads(messages: DataFrame) -> IngestResult:
    """Decode reader messages; each record of an accepted message becomes a staged read."""
    ok, rejected = parse_payloads(messages)
    reads = to_staged_reads(explode_tag_records(ok), message_read_id())
    return IngestResult(reads, rejected)


def ingest_reader_messages(spark: SparkSession, root: str) -> DataFrame:
    """Staged reads decoded from the fixed-reader messages."""
    return ingest_reads(Tables(spark, root)["reader_messages"]).reads


def explode_message_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record of every parseable message, including messages the ingest rejects."""
    d = decode_payloads(Tables(spark, root)["reader_messages"]).filter("is_object")
    return explode_tag_records(d).select("seq", F.col("pos").cast("int"), "hardwareKey",
                                         "commandCode", "epc", "antNo", "len")


def message_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per reader and outcome: messages, records and messages whose declared count is wrong."""
    d = decode_payloads(Tables(spark, root)["reader_messages"])
    reason = (F.when(~F.col("is_object"), F.lit("not json"))
               .when(~payload_ok(), F.lit("missing fields")).otherwise(F.lit("ok")))
    n = F.coalesce(F.size("env.tagRecords"), F.lit(0))
    declared = F.col("env.tagRecNums")
    as_int = F.when(declared.rlike(r"^[+-]?[0-9]+\z"), declared.try_cast("bigint"))
    wrong = F.coalesce(as_int != n.cast("bigint"), F.lit(True))
    rows = d.select(F.when(F.col("is_object"), F.col("env.hardwareKey")).alias("hardwareKey"),
                    reason.alias("reason"),
                    F.when(F.col("is_object"), n).otherwise(F.lit(0)).alias("_n"),
                    (F.col("is_object") & wrong).alias("_wrong"))
    return rows.groupBy("hardwareKey", "reason").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("_n").cast("bigint").alias("records"),
        F.count_if("_wrong").alias("count_mismatch"))


def bridge_reads(reads: DataFrame, sites: DataFrame) -> DataFrame:
    """Fixed-reader tag-log rows from staged reads, located through the reader-site table.

    The site table has about one row per reader. The planner broadcasts it when its measured
    size is under the broadcast threshold (then the reads are never shuffled) and falls back
    to a shuffle join when a site table outgrows it. Reads decoded from messages keep their pos.
    """
    s = sites.select(F.col("hardwareKey").alias("_hk"), "listing_id", "warehouse_name")
    j = reads.join(s, reads["hardwareKey"] == s["_hk"], "left")
    return j.select(
        "seq", F.col("pos") if "pos" in reads.columns else F.lit(0).alias("pos"),
        F.lit("large").alias("log_kind"),
        F.col("id").alias("log_id"), F.col("epc").alias("rfid_id"), "hardwareKey",
        parse_read_time("read_timestamp").alias("received_at"),
        "listing_id", "warehouse_name", F.lit(False).alias("processed"))


def bridge_reads_to_gate_log(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return bridge_reads(t["tag_reads"], t["reader_sites"])


def reads_by_id(staged: DataFrame, read_log: DataFrame, readers=None) -> DataFrame:
    """Pending reads of the chosen readers not yet in the read log, one per id (lowest seq)."""
    cand = scope_to(pending_rows(staged), "hardwareKey", readers).filter(present("id"))
    first = top_one(cand, ["id"], [F.col("seq").asc()])
    return to_read_log(new_rows_only(first, read_log, "id"))


def sync_reads_by_id(spark: SparkSession, root: str, readers=None,
                     read_log: DataFrame | None = None) -> DataFrame:
    """Read-log rows to append: pending reads copied once per read id."""
    t = Tables(spark, root)
    if read_log is None:
        read_log = spark.createDataFrame([], READ_LOG)
    return reads_by_id(t["tag_reads"], read_log, readers)


def chosen_readers(readers: str | list[str] | None) -> list[str] | None:
    """Reader names given as a list or, from the command line, as text with commas; None for all."""
    return readers.split(",") if isinstance(readers, str) else readers


def run_read_log(spark: SparkSession, root: str, out: str, run_ts=DEFAULT_RUN_TS,
                 readers: str | list[str] | None = None) -> None:
    """Append the pending reads of the chosen readers to the log `out`/read_log, once per read id.

    Reads are skipped that the read log in `root` or an earlier run has. The run is known by its
    time: repeated with the same time it replaces its own rows.
    """
    t, log = Tables(spark, root), table_path(out, "read_log")
    seen = t["read_log"].select("id").unionByName(
        other_runs(spark, log, READ_LOG, str(run_ts)).select("id"))
    new = reads_by_id(t["tag_reads"], seen, chosen_readers(readers))
    append_log(new.select(*READ_LOG.fieldNames()), log, str(run_ts))


@dataclass
class LatestResult:
    log: DataFrame       # winners to append to the read log
    staging: DataFrame   # staged reads with every candidate flagged


def reads_latest(staged: DataFrame, readers=None) -> LatestResult:
    """Newest pending read per reader and tag; every candidate read is flagged processed."""
    cand = scope_to(pending_rows(staged), "hardwareKey", readers).withColumn(
        "read_time", parse_read_time("read_timestamp"))
    winners = latest_per_epc(cand)
    return LatestResult(to_read_log(winners), mark_processed(staged, cand, "seq"))


def sync_reads_latest(spark: SparkSession, root: str, readers=None) -> DataFrame:
    return reads_latest(Tables(spark, root)["tag_reads"], readers).log


def run_read_sync(spark: SparkSession, root: str, out: str,
                  readers: str | list[str] | None = None) -> None:
    """Log the newest pending read per reader and tag; write the read log and flagged reads to `out`.

    `out` is a new folder. A next run from there finds these reads processed and logs none again.
    """
    t = Tables(spark, root)
    done = reads_latest(t["tag_reads"], chosen_readers(readers))
    t["read_log"].unionByName(done.log).write.parquet(table_path(out, "read_log"))
    done.staging.write.parquet(table_path(out, "tag_reads"))


def new_reads_only(spark: SparkSession, root: str, read_log: DataFrame | None = None) -> DataFrame:
    """Staged reads whose id is not yet logged, one row per id with its copy count.

    Aggregated with min(struct) rather than a window, so Spark combines map-side and a
    re-sent id with many copies never lands whole in one task.
    """
    reads = Tables(spark, root)["tag_reads"]
    if read_log is None:
        read_log = reads.filter(F.col("processed") == F.lit(True)).select("id")
    cand = new_rows_only(reads.filter(present("id")), read_log, "id")
    g = cand.groupBy("id").agg(F.min(F.struct("seq", "hardwareKey", "epc")).alias("_f"),
                               F.count(F.lit(1)).alias("copies"))
    return g.select("id", "_f.seq", "_f.hardwareKey", "_f.epc", "copies")


def latest_read_per_reader_epc(spark: SparkSession, root: str) -> DataFrame:
    """Newest read per reader and tag over all staged reads, with the group's read count.

    max_by over a (time, seq) struct is an ordinary aggregate, so it is combined map-side
    before the shuffle; NULL times sort oldest because a NULL struct field orders first.
    """
    r = Tables(spark, root)["tag_reads"].withColumn("read_time", parse_read_time("read_timestamp"))
    g = r.groupBy("hardwareKey", "epc").agg(
        F.max(F.struct(F.col("read_time"), F.col("seq"), F.col("id"))).alias("_w"),
        F.count(F.lit(1)).alias("reads"))
    return g.select("hardwareKey", "epc", "_w.seq", "_w.id", "_w.read_time", "reads")
