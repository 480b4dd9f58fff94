"""The full inventory refresh: five stages in order, each seeing the tables the previous left.

Order: handheld sync, handheld receiving, fixed-reader receiving, picking sync, picking apply.
Picking runs last and therefore wins within one refresh whatever the timestamps. Since a later
stage overrides an earlier one, the log rows of all stages are looked at once: the last row per tag,
by stage and then by time, is what remains of them, and one merge brings it into the inventory.

`full_inventory_refresh` is that as one lazy plan. `run_refresh` writes what the refresh adds and
the tables it changes, and its stages to the refresh history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F

from tagflow.functions import instant
from tagflow.operators.joins import not_in_ledger, stage_type
from tagflow.operators.prepare import is_valid, pending_rows, to_skip_log
from tagflow.operators.update import (
    merge_tag_state, new_entries, picking_rules, receiving_rules, record_processed,
)
from tagflow.plans.common import DEFAULT_RUN_TS, Tables
from tagflow.plans.picking import sync_picking
from tagflow.plans.receiving import LEDGER_KEY, SyncResult, new_skips, sync_handheld
from tagflow.schemas import PENDING_WORK, REASON_MISSING, TABLES, TAG_LOG
from tagflow.sources.tables import scan_table, table_path

#: Tables that only grow, and those that a refresh writes anew.
GROWING = ["tag_log", "processed_ledger", "skipped_tags", "applied_rows"]
REWRITTEN = ["handheld_submissions", "picking_details", "tag_inventory"]
STATE_TABLES = [*REWRITTEN, *GROWING]
HISTORY = "refresh_summaries"
STAGES = ["sync_handheld_submissions", "receive_handheld_scans", "receive_gate_scans",
          "sync_picking_sessions", "apply_picking_scans"]
#: The kinds of log rows in the order in which their stages apply them.
KINDS = {"small": "receive_handheld_scans", "large": "receive_gate_scans",
         "picking": "apply_picking_scans"}


def log_rows(new_rows: DataFrame, kind: str) -> DataFrame:
    """New log rows in the shape of the tag log; seq is still that of the submission."""
    def text(name: str) -> Column:
        return F.col(name) if name in new_rows.columns else F.lit(None).cast("string").alias(name)

    return new_rows.select(
        F.col("seq").cast("bigint"), F.col("pos").cast("int"), F.lit(kind).alias("log_kind"),
        "log_id", "rfid_id", "warehouse_name", "listing_id", text("source"), text("hardwareKey"),
        "received_at", "processed")


def appended_rows(new_rows: DataFrame, kind: str, tag_log: DataFrame) -> DataFrame:
    """New log rows as tag_log rows with fresh seq values.

    seq = base + 1 + submission seq * width + pos, where base is the highest existing seq and
    width is one more than the highest new pos. The values lie above every existing seq, are
    unique, and keep (submission seq, pos) order. Both numbers are scalar subqueries, so they
    are computed inside the same plan instead of by separate jobs on the driver.
    """
    base = tag_log.agg(F.coalesce(F.max("seq"), F.lit(-1)).cast("bigint")).scalar()
    width = new_rows.agg((F.coalesce(F.max("pos"), F.lit(0)) + 1).cast("bigint")).scalar()
    seq = base + F.lit(1) + F.col("seq") * width + F.col("pos")
    return log_rows(new_rows, kind).withColumn("seq", seq).select(*TAG_LOG.fieldNames())


def pending_work(tag_log: DataFrame, ledger: DataFrame, applied: DataFrame,
                 new_rows: DataFrame | None = None) -> DataFrame:
    """Log rows that the three applying stages find, each marked as valid or not.

    Left out are rows that the ledger or `applied` (seq of rows without a log_id) list as done, and
    fixed-reader rows whose log_id a valid handheld row of the same refresh enters in the ledger.
    `new_rows` are not in the log yet and count as newer than its rows.
    """
    done = applied.select(F.col("seq").alias("_done"))
    rows = pending_rows(tag_log).filter(F.col("log_kind").isin(list(KINDS)))
    rows = rows.join(done, rows["seq"] == done["_done"], "left_anti").withColumn("fresh", F.lit(False))
    if new_rows is not None:
        rows = rows.unionByName(new_rows.withColumn("fresh", F.lit(True)))
    rows = not_in_ledger(rows, ledger).withColumn("valid", is_valid())
    taken = (rows.filter((F.col("log_kind") == "small") & F.col("valid"))
             .select(F.col("log_id").alias("_taken")).filter(F.col("_taken").isNotNull()))
    hidden = (rows["log_kind"] == "large") & (rows["log_id"] == taken["_taken"])
    return rows.join(taken, hidden, "left_anti")


def merge_work(inventory: DataFrame, work: DataFrame, by_stage: bool = True) -> DataFrame:
    """The inventory after all stages have applied their valid rows.

    Per tag the last stage that has a row for it wins, with its newest row; without by_stage it is
    the newest row of any stage. Only the epc depends on more than that: receiving sets it, while
    picking keeps one that is there.
    """
    order = list(KINDS) if by_stage else []
    stage = F.array_position(F.array(*map(F.lit, order)).cast("array<string>"), F.col("log_kind"))
    newest = F.struct(stage.alias("stage"), "received_at", "fresh", "seq", "pos", "log_kind",
                      "warehouse_name", "listing_id", "source", "hardwareKey")
    last = work.filter("valid").groupBy("rfid_id").agg(
        F.max(newest).alias("row"), F.bool_or(F.col("log_kind") != "picking").alias("received"))
    picked, by_reader = F.col("w_log_kind") == "picking", F.col("w_log_kind") == "large"
    received, picking = receiving_rules(), picking_rules()
    return merge_tag_state(inventory, last.select("rfid_id", "received", "row.*"), received | {
        "status": F.when(picked, picking["status"]).otherwise(received["status"]),
        "epc": F.when(F.col("w_received"), received["epc"]).otherwise(picking["epc"]),
        "hardwareKey": F.when(picked, picking["hardwareKey"]).when(by_reader, F.col("w_hardwareKey"))
                        .otherwise(received["hardwareKey"])})


def refresh_state(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables that a refresh reads."""
    tables = Tables(spark, root)
    return {name: tables[name] for name in [*STATE_TABLES, HISTORY, "cleaning_tours"]}


def full_inventory_refresh(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Tag inventory after one full refresh over the tables in `root`."""
    t = refresh_state(spark, root)
    new = log_rows(sync_handheld(t["handheld_submissions"], t["skipped_tags"], run_ts).log, "small")
    picked = sync_picking(t["picking_details"], t["cleaning_tours"], t["skipped_tags"], run_ts).log
    work = pending_work(t["tag_log"], t["processed_ledger"], t["applied_rows"],
                        new.unionByName(log_rows(picked, "picking")))
    return merge_work(t["tag_inventory"], work)


def write_run(spark: SparkSession, t: dict[str, DataFrame], place: Callable[[str], str],
              run_ts=DEFAULT_RUN_TS) -> dict[str, tuple[int, int]]:
    """Run a refresh over the tables `t`, which then hold what it made of them.

    What the refresh appends to a growing table, and the next state of the others, is written to
    place(table name) and read back, so no table is overwritten that the run still reads and a
    lost executor repeats no more than one write. Writing again to the same places replaces them.
    Stages are counted while their rows are written. If one fails, the history gets it as an error
    and the refresh fails. Returns (pending, updated) of every stage.
    """
    counts: dict[str, tuple[int, int]] = {}

    def keep(name: str, rows: DataFrame, mode: str = "overwrite") -> DataFrame:
        rows.write.mode(mode).parquet(place(name))
        return scan_table(spark, place(name), TABLES.get(name, PENDING_WORK))

    def sync(stage: str, name: str, found: SyncResult) -> None:
        seen = Observation()
        keep(name, found.marked.observe(seen, F.count_if("pending").alias("pending"),
                                        F.count_if("done").alias("updated")).drop("pending", "done"))
        counts[stage] = seen.get.get("pending", 0), seen.get.get("updated", 0)

    before, log = dict(t), t["tag_log"]
    try:
        small = sync_handheld(before["handheld_submissions"], before["skipped_tags"], run_ts)
        new = keep("tag_log", appended_rows(small.log, "small", log))
        sync(STAGES[0], "handheld_submissions", small)
        picked = sync_picking(before["picking_details"], before["cleaning_tours"],
                              before["skipped_tags"], run_ts)
        new = keep("tag_log", appended_rows(picked.log, "picking", log.unionByName(new)), "append")
        sync(STAGES[3], "picking_details", picked)
        t["tag_log"] = log.unionByName(new)

        seen = Observation()
        of = {(kind, valid): F.count_if((F.col("log_kind") == kind) & (F.col("valid") == valid))
              for kind in KINDS for valid in (True, False)}
        found = pending_work(t["tag_log"], before["processed_ledger"], before["applied_rows"])
        work = keep("pending_work", found.observe(
            seen, *[n.alias(f"{kind}_{valid}") for (kind, valid), n in of.items()]))
        valid, rejected = work.filter("valid"), work.filter(~F.col("valid"))
        kind = stage_type()
        at = F.when(F.col("log_kind") == "picking", instant(run_ts))
        entries = new_entries(record_processed(valid.withColumn("_at", at), kind, F.col("_at")),
                              before["processed_ledger"], LEDGER_KEY)
        skips = new_skips(to_skip_log(rejected, kind, instant(run_ts), REASON_MISSING),
                          before["skipped_tags"])
        added = {"processed_ledger": entries,
                 "skipped_tags": small.skips.unionByName(picked.skips).unionByName(skips),
                 "applied_rows": valid.filter(F.col("log_id").isNull()).select("seq")}
        for name, rows in added.items():
            t[name] = before[name].unionByName(keep(name, rows))
        keep("tag_inventory", merge_work(before["tag_inventory"], work))
        for name in REWRITTEN:
            t[name] = scan_table(spark, place(name), TABLES[name])
        for name, stage in KINDS.items():
            good, bad = (seen.get.get(f"{name}_{valid}", 0) for valid in (True, False))
            counts[stage] = good + bad, good
    finally:
        t[HISTORY] = before[HISTORY].unionByName(
            keep(HISTORY, stage_history(spark, before[HISTORY], run_ts, counts)))
    return counts


def stage_history(spark: SparkSession, history: DataFrame, run_ts,
                  counts: dict[str, tuple[int, int]]) -> DataFrame:
    """History rows of one run; the first stage without counts failed and ends it."""
    first = history.agg(F.coalesce(F.max("seq"), F.lit(-1)) + 1).first()[0]
    rows = []
    for stage in STAGES:
        pending, updated = counts.get(stage, (None, None))
        status = "error" if pending is None else "success" if updated else "skipped"
        rows.append((first + len(rows), stage, status, pending, updated,
                     None if pending is None else pending - updated))
        if pending is None:
            break
    told = spark.createDataFrame(rows, "seq long, stage string, status string, pending long, "
                                 "updated long, skipped long")
    return told.withColumn("run_ts", instant(run_ts)).select(*TABLES[HISTORY].fieldNames())


def write_refresh(spark: SparkSession, tables: dict[str, DataFrame], target_root: str,
                  run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Run the refresh over `tables` and write every table to the new folder `target_root`.

    What the run added lies in `run` below it. The refresh history is written also when the refresh
    fails. Returns this run's rows of the history.
    """
    root, t = target_root.rstrip("/"), dict(tables)
    try:
        write_run(spark, t, lambda name: table_path(f"{root}/run", name), run_ts)
    finally:
        t[HISTORY].write.parquet(table_path(root, HISTORY))
    for name in [*STATE_TABLES, "cleaning_tours"]:
        t[name].write.parquet(table_path(root, name))
    return scan_table(spark, table_path(f"{root}/run", HISTORY), TABLES[HISTORY])


def run_refresh(spark: SparkSession, source_root: str, target_root: str, run_ts=DEFAULT_RUN_TS
                ) -> DataFrame:
    """Run the refresh over the tables of `source_root`, writing every table to `target_root`.

    See write_refresh. The source tables are only read.
    """
    return write_refresh(spark, refresh_state(spark, source_root), target_root, run_ts)


def logged_rows(tag_log: DataFrame) -> DataFrame:
    """All log rows, pending or applied, marked as valid or not."""
    return (tag_log.filter(F.col("log_kind").isin(list(KINDS)))
            .withColumn("fresh", F.lit(False)).withColumn("valid", is_valid()))


def rebuild_inventory_from_log(spark: SparkSession, root: str) -> DataFrame:
    """Tag inventory as the whole log tells it: the last valid row of a tag gives its state.

    Repairs states that scans replayed, late or out of order have left wrong.
    """
    t = Tables(spark, root)
    return merge_work(t["tag_inventory"], logged_rows(t["tag_log"]), by_stage=False)


def run_inventory_rebuild(spark: SparkSession, root: str, out: str, run_ts=DEFAULT_RUN_TS) -> None:
    """Rebuild the inventory from the log and write it to the new folder `out`.

    Valid rows that were pending go to the ledger and the applied rows, so that no refresh applies
    them again. `rebuild_summary` tells how many inventory rows changed.
    """
    t = refresh_state(spark, root)
    rows = logged_rows(t["tag_log"])
    merge_work(t["tag_inventory"], rows, by_stage=False).write.parquet(table_path(out, "tag_inventory"))
    done = pending_work(t["tag_log"], t["processed_ledger"], t["applied_rows"]).filter("valid")
    at = F.when(F.col("log_kind") == "picking", instant(run_ts))
    entries = record_processed(done.withColumn("_at", at), stage_type(), F.col("_at"))
    t["processed_ledger"].unionByName(entries).write.parquet(table_path(out, "processed_ledger"))
    t["applied_rows"].unionByName(done.filter(F.col("log_id").isNull()).select("seq")).write.parquet(
        table_path(out, "applied_rows"))
    rebuilt = scan_table(spark, table_path(out, "tag_inventory"), TABLES["tag_inventory"])
    changed = rebuilt.exceptAll(t["tag_inventory"]).agg(F.count("*").alias("changed"))
    changed.write.parquet(table_path(out, "rebuild_summary"))
