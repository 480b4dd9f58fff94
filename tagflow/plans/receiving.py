"""Handheld sync and the three inventory-update stages (handheld, fixed reader, picking)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tagflow.functions import instant, local_time

from tagflow.operators.joins import latest_per_tag, not_in_ledger, stage_type
from tagflow.operators.prepare import (
    assign_ids, explode_tag_list, pending_rows, split_valid, to_skip_log, to_tag_log, validate,
)
from tagflow.functions.text import tag_tokens
from tagflow.operators.update import (
    mark_processed, merge_picking, merge_receiving, new_entries, record_processed,
)
from tagflow.plans.common import DEFAULT_RUN_TS, Tables
from tagflow.schemas import (
    HANDHELD_ID_PREFIX, HANDHELD_SOURCE, LOG_TYPE_PICKING, LOG_TYPE_RECEIVING, REASON_EMPTY_LIST,
    REASON_MISSING,
)

SKIP_KEY = ["log_type", "log_id", "rfid_id", "reason"]
LEDGER_KEY = ["log_id", "rfid_id", "log_type"]

# Stage name, tag_log kind and ledger type of the three inventory-update stages.
STAGES = {
    "receive_small": ("small", LOG_TYPE_RECEIVING),
    "receive_large": ("large", LOG_TYPE_RECEIVING),
    "apply_picking": ("picking", LOG_TYPE_PICKING),
}


@dataclass
class SyncResult:
    log: DataFrame        # new tag-log rows
    marked: DataFrame     # next state of the staging table, with rows marked pending and done
    skips: DataFrame      # skip rows to append
    counts: DataFrame     # tags per submission

    @property
    def staging(self) -> DataFrame:
        """Next state of the staging table."""
        return self.marked.drop("pending", "done")


@dataclass
class StageResult:
    inventory: DataFrame  # next inventory snapshot
    ledger: DataFrame     # ledger rows to append
    skips: DataFrame      # skip rows to append
    applied: DataFrame    # seq of the rows applied without a log_id
    winners: DataFrame    # newest valid pending row per tag
    pending: DataFrame    # the pending rows the stage considered
    prior_inventory: DataFrame
    stage: str

    @property
    def summary(self) -> DataFrame:
        """One row of counts, built only when asked for."""
        return stage_summary(self.pending, self.prior_inventory, self.stage)


def has_tokens(list_col: str) -> Column:
    return F.coalesce(F.size(tag_tokens(list_col)) > F.lit(0), F.lit(False))


def new_skips(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Skip rows not already logged, compared null-safely on (log_type, log_id, rfid_id,
    reason); one row per remaining key, with the latest received_at."""
    fresh = new_entries(rows, existing, SKIP_KEY)
    return fresh.groupBy(*SKIP_KEY).agg(F.max("received_at").alias("received_at"),
                                        F.max("logged_at").alias("logged_at")).select(
        "log_id", "rfid_id", "log_type", "reason", "received_at", "logged_at")


def sync_handheld(staging: DataFrame, skipped: DataFrame, run_ts=DEFAULT_RUN_TS) -> SyncResult:
    """Explode pending handheld submissions into log rows, one per scanned tag.

    Each pending row is handled by itself (re-sent copies too). Missing ids are derived from
    seq and written back, exploded submissions are flagged, and submissions whose list has no
    tag stay pending and are skip-logged once.
    """
    local = local_time(run_ts)
    pending = assign_ids(pending_rows(staging), HANDHELD_ID_PREFIX).withColumn(
        "_has", has_tokens("rfid_list"))
    exploded = explode_tag_list(pending.filter("_has"), "rfid_list",
                                ["seq", "log_id", "warehouse_name", "listing_id"])
    log = to_tag_log(exploded, HANDHELD_SOURCE, local)
    empty = pending.filter(~F.col("_has")).withColumn("received_at", local)
    skips = new_skips(to_skip_log(empty, LOG_TYPE_RECEIVING, instant(run_ts), REASON_EMPTY_LIST),
                      skipped)
    ids = pending.select(F.col("seq").alias("_s"), F.col("log_id").alias("_id"), "_has")
    j = staging.join(ids, staging["seq"] == ids["_s"], "left")
    next_staging = j.select(
        "seq",
        F.coalesce(F.col("_id"), F.col("log_id")).alias("log_id"),
        "rfid_list", "warehouse_name", "listing_id",
        F.when(F.col("_has"), F.lit(True)).otherwise(F.col("processed")).alias("processed"),
        F.col("_s").isNotNull().alias("pending"), F.coalesce("_has", F.lit(False)).alias("done"))
    counts = log.groupBy("log_id").agg(F.count(F.lit(1)).alias("tags"))
    return SyncResult(log, next_staging, skips, counts)


def stage_log(tag_log: DataFrame, kind: str) -> DataFrame:
    return tag_log.filter(F.col("log_kind") == F.lit(kind))


def pending_stage_rows(tag_log: DataFrame, ledger: DataFrame, kind: str,
                       applied: DataFrame | None = None) -> DataFrame:
    """Unflagged rows of one log kind whose log_id the ledger lacks for that stage.

    `applied` holds the seq of rows applied earlier without a log_id, which are done as well.
    """
    log_type = LOG_TYPE_PICKING if kind == "picking" else LOG_TYPE_RECEIVING
    rows = not_in_ledger(pending_rows(stage_log(tag_log, kind)), ledger, log_type)
    if applied is None:
        return rows
    done = applied.select(F.col("seq").alias("_done"))
    return rows.join(done, rows["seq"] == done["_done"], "left_anti")


def stage_summary(pending: DataFrame, inventory: DataFrame, stage: str) -> DataFrame:
    """Counts of what a stage does. updated counts valid rows, not changed tags.

    Rows are first counted per (rfid_id, valid), then joined to the inventory's tag ids, and
    one global aggregate produces every count.
    """
    groups = validate(pending).groupBy("rfid_id", "valid").agg(F.count(F.lit(1)).alias("_rows"))
    known = inventory.select(F.col("rfid_id").alias("_inv")).distinct()
    j = groups.join(known, groups["rfid_id"] == known["_inv"], "left")
    valid = F.col("valid")
    out = j.agg(
        F.sum("_rows").alias("pending"),
        F.sum(F.when(valid, F.col("_rows"))).alias("valid"),
        F.sum(F.when(~valid, F.col("_rows"))).alias("invalid"),
        F.count_if(valid).alias("tags"),
        F.count_if(valid & F.col("_inv").isNotNull()).alias("matched"),
        F.count_if(valid & (F.col("_rows") > 1)).alias("conflicts"))
    z = F.lit(0)
    return out.select(
        F.lit(stage).alias("stage"),
        F.coalesce("pending", z).cast("bigint").alias("pending"),
        F.coalesce("valid", z).cast("bigint").alias("valid"),
        F.coalesce("invalid", z).cast("bigint").alias("invalid"),
        F.coalesce("valid", z).cast("bigint").alias("updated"),
        F.col("tags").cast("bigint"), F.col("matched").cast("bigint"),
        (F.col("tags") - F.col("matched")).cast("bigint").alias("unmatched"),
        F.col("conflicts").cast("bigint"))


def apply_stage(tag_log: DataFrame, inventory: DataFrame, ledger: DataFrame, skipped: DataFrame,
                stage: str, run_ts=DEFAULT_RUN_TS, applied: DataFrame | None = None
                ) -> StageResult:
    """One inventory-update stage: pending valid rows of a log kind, newest row per tag wins.

    The same pending set feeds validation, the merge and the ledger, so a row is applied and
    ledgered together or not at all. Invalid rows stay unledgered and are skip-logged once.
    The ledger can't mark a row without a log_id as done; such rows are returned by seq, and
    those that `applied` lists from earlier runs are not applied again over newer state.
    """
    kind, log_type = STAGES[stage]
    pending = pending_stage_rows(tag_log, ledger, kind, applied)
    valid, rejected = split_valid(pending)
    winners = latest_per_tag(valid)
    if kind == "picking":
        nxt = merge_picking(inventory, winners)
        processed_at = instant(run_ts)
    else:
        nxt = merge_receiving(inventory, winners, from_reader=(kind == "large"))
        processed_at = F.lit(None).cast("timestamp")
    ledger_rows = new_entries(record_processed(valid, log_type, processed_at), ledger, LEDGER_KEY)
    skips = new_skips(to_skip_log(rejected, log_type, instant(run_ts), REASON_MISSING), skipped)
    return StageResult(nxt, ledger_rows, skips, valid.filter(F.col("log_id").isNull()).select("seq"),
                       winners, pending, inventory, stage)


def _stage_job(stage: str):
    def job(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
        t = Tables(spark, root)
        return apply_stage(t["tag_log"], t["tag_inventory"], t["processed_ledger"],
                           t["skipped_tags"], stage, run_ts, t["applied_rows"]).inventory
    return job


def sync_handheld_submissions(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Tag-log rows a handheld sync appends for the pending submissions."""
    t = Tables(spark, root)
    return sync_handheld(t["handheld_submissions"], t["skipped_tags"], run_ts).log


receive_handheld_scans = _stage_job("receive_small")
receive_handheld_scans.__doc__ = "Inventory after applying pending valid handheld log rows."
receive_gate_scans = _stage_job("receive_large")
receive_gate_scans.__doc__ = "Inventory after applying pending valid fixed-reader log rows."
apply_picking_scans = _stage_job("apply_picking")
apply_picking_scans.__doc__ = "Inventory after applying pending valid picking log rows."


def apply_stage_summary(spark: SparkSession, root: str) -> DataFrame:
    """What each inventory-update stage would do now: pending, valid, skipped, matched counts."""
    t = Tables(spark, root)
    parts = [stage_summary(pending_stage_rows(t["tag_log"], t["processed_ledger"], kind),
                           t["tag_inventory"], stage)
             for stage, (kind, _) in STAGES.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pending_log_rows(spark: SparkSession, root: str) -> DataFrame:
    """Tag-log rows not yet applied: unflagged and not ledgered for their stage."""
    t = Tables(spark, root)
    log = pending_rows(t["tag_log"])
    return not_in_ledger(log, t["processed_ledger"]).select("seq", "log_kind", "log_id", "rfid_id")


def validate_tag_log(spark: SparkSession, root: str) -> DataFrame:
    """Every tag-log row with valid, reason and the names of its missing fields."""
    t = Tables(spark, root)
    return validate(t["tag_log"]).select("seq", "valid", "reason", "missing")


def new_skip_rows(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Skip rows a receiving or picking run must append, without repeating logged rejects."""
    t = Tables(spark, root)
    log = not_in_ledger(pending_rows(t["tag_log"]), t["processed_ledger"])
    _, rejected = split_valid(log)
    rows = to_skip_log(rejected, stage_type("log_kind"), instant(run_ts), REASON_MISSING)
    return new_skips(rows, t["skipped_tags"])
