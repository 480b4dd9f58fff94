"""Audits of the tag log, ledger, skip log and inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagflow.functions import instant, norm_name, parse_read_time, present
from tagflow.operators.joins import (
    latest_per_tag as newest_row_per_tag, not_in_ledger, not_in_ledger_null_aware, stage_type,
    take_batch, top_one,
)
from tagflow.operators.prepare import explode_tag_list, is_valid, pending_rows, validate
from tagflow.plans.common import DEFAULT_RUN_TS, Tables
from tagflow.schemas import HANDHELD_ID_PREFIX, PICKING_ID_PREFIX
from tagflow.functions.ids import fill_id
from tagflow.operators.sequence import prior_chunk_max, with_chunk
from tagflow.sources.tables import table_path


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[tuple[str, str]], how: str) -> DataFrame:
    cond = None
    for lk, rk in keys:
        c = left[lk].eqNullSafe(right[rk])
        cond = c if cond is None else cond & c
    return left.join(right, cond, how)


def latest_per_tag(spark: SparkSession, root: str) -> DataFrame:
    """Newest valid tag-log row per tag across all sources."""
    log = Tables(spark, root)["tag_log"].filter(is_valid())
    return newest_row_per_tag(log).select("rfid_id", "seq", "pos", "log_kind", "log_id",
                                          "warehouse_name", "listing_id", "received_at")


def pending_log_rows_null_aware(spark: SparkSession, root: str) -> DataFrame:
    """Pending rows under NOT IN: a NULL ledger log_id of a stage hides that whole stage."""
    t = Tables(spark, root)
    return not_in_ledger_null_aware(pending_rows(t["tag_log"]), t["processed_ledger"]).select(
        "seq", "log_kind", "log_id", "rfid_id")


def merge_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Known tags that several valid pending rows of one stage would update."""
    t = Tables(spark, root)
    pend = not_in_ledger(pending_rows(t["tag_log"]), t["processed_ledger"]).filter(is_valid())
    known = t["tag_inventory"].select("rfid_id")
    g = (pend.join(known, "rfid_id", "left_semi").groupBy("log_kind", "rfid_id")
         .agg(F.count(F.lit(1)).alias("source_rows"), F.countDistinct("log_id").alias("log_ids"),
              F.min("received_at").alias("first_received"),
              F.max("received_at").alias("last_received")))
    return g.filter(F.col("source_rows") > 1)


def submission_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tags per submission, distinct tags, and rows whose tag repeats within the submission."""
    log = Tables(spark, root)["tag_log"]
    per_tag = log.groupBy("log_kind", "log_id", "rfid_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("received_at").alias("first"))
    return per_tag.groupBy("log_kind", "log_id").agg(
        F.sum("n").cast("bigint").alias("tags"),
        F.count("rfid_id").alias("distinct_tags"),
        F.coalesce(F.sum(F.when(F.col("rfid_id").isNotNull() & (F.col("n") > 1), F.col("n"))),
                   F.lit(0)).cast("bigint").alias("repeated_tags"),
        F.min("first").alias("first_received"))


def _skip_pair_distinct() -> F.Column:
    # distinct (log_id, rfid_id) with NULLs equal: count distinct over a struct, which is never NULL
    return F.countDistinct(F.struct("log_id", "rfid_id"))


def skip_alerts(spark: SparkSession, root: str, threshold: int = 100) -> DataFrame:
    """Hours in which rejects of one stage and reason exceed the threshold."""
    from tagflow.functions import hour_of_instant
    s = Tables(spark, root)["skipped_tags"]
    g = s.groupBy(hour_of_instant("logged_at").alias("hour"), "log_type", "reason").agg(
        F.count(F.lit(1)).alias("skips"), _skip_pair_distinct().alias("distinct_rows"))
    return g.filter(F.col("skips") > F.lit(threshold))


def skip_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily rejects per stage and reason: raw, distinct (log_id, rfid_id), and submissions."""
    from tagflow.functions import utc_date
    s = Tables(spark, root)["skipped_tags"]
    return s.groupBy(utc_date("logged_at").alias("day"), "log_type", "reason").agg(
        F.count(F.lit(1)).alias("skips"), _skip_pair_distinct().alias("distinct_rows"),
        F.countDistinct("log_id").alias("submissions"))


def expire_skips(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS, days: int = 30) -> DataFrame:
    """Skip-log rows within the retention period."""
    s = Tables(spark, root)["skipped_tags"]
    cutoff = instant(run_ts) - F.expr(f"make_dt_interval({int(days)}, 0, 0, 0)")
    return s.filter(F.col("logged_at") >= cutoff)


def run_skip_expiry(spark: SparkSession, root: str, out: str, run_ts=DEFAULT_RUN_TS,
                    days: int = 30) -> None:
    """Write the skip log without expired rows to `out`, a new folder; `root` stays as it is."""
    expire_skips(spark, root, run_ts, int(days)).write.parquet(table_path(out, "skipped_tags"))


def dedupe_skip_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct reject with first and last time logged and the repeat count."""
    s = Tables(spark, root)["skipped_tags"]
    return s.groupBy("log_type", "log_id", "rfid_id", "reason").agg(
        F.min("received_at").alias("received_at"), F.min("logged_at").alias("first_logged"),
        F.max("logged_at").alias("last_logged"), F.count(F.lit(1)).alias("times"))


def replay_skips(spark: SparkSession, root: str) -> DataFrame:
    """Skipped tag-log rows that are valid now and not ledgered, to feed another run."""
    t = Tables(spark, root)
    log = t["tag_log"].withColumn("_st", stage_type("log_kind")).filter(is_valid())
    skips = t["skipped_tags"].select(F.col("log_id").alias("_sl"), F.col("rfid_id").alias("_sr"),
                                     F.col("log_type").alias("_stp")).distinct()
    led = t["processed_ledger"].select(F.col("log_id").alias("_ll"), F.col("rfid_id").alias("_lr"),
                                       F.col("log_type").alias("_ltp")).distinct()
    hit = _null_safe_join(log, skips, [("log_id", "_sl"), ("rfid_id", "_sr"), ("_st", "_stp")],
                          "left_semi")
    out = _null_safe_join(hit, led, [("log_id", "_ll"), ("rfid_id", "_lr"), ("_st", "_ltp")],
                          "left_anti")
    return out.select("seq", "log_kind", "log_id", "rfid_id")


def assign_submission_ids(spark: SparkSession, root: str) -> DataFrame:
    """A usable log_id for every handheld and picking staging row."""
    t = Tables(spark, root)
    parts = []
    for table, prefix in (("handheld_submissions", HANDHELD_ID_PREFIX),
                          ("picking_details", PICKING_ID_PREFIX)):
        df = t[table]
        parts.append(df.select(F.lit(table).alias("source_table"), "seq",
                               fill_id("log_id", prefix).alias("log_id"),
                               (~present("log_id")).alias("generated")))
    return parts[0].unionByName(parts[1])


def inventory_log_drift(spark: SparkSession, root: str) -> DataFrame:
    """Inventory rows whose location disagrees with the tag's newest valid log row."""
    t = Tables(spark, root)
    w = newest_row_per_tag(t["tag_log"].filter(is_valid())).select(
        F.col("rfid_id").alias("_r"), "log_kind", F.col("listing_id").alias("log_listing_id"),
        F.col("warehouse_name").alias("log_warehouse"), "received_at")
    inv = t["tag_inventory"]
    j = inv.join(w, inv["rfid_id"] == w["_r"], "inner")
    differs = ~(F.col("listing_id").eqNullSafe(F.col("log_listing_id"))
                & F.col("wh_name").eqNullSafe(F.col("log_warehouse")))
    return j.filter(differs).select("rfid_id", "status", "listing_id", "wh_name", "log_kind",
                                    "log_listing_id", "log_warehouse", "received_at")


def picked_tags_per_listing_day(spark: SparkSession, root: str) -> DataFrame:
    log = Tables(spark, root)["tag_log"].filter(F.col("log_kind") == F.lit("picking"))
    return log.groupBy("listing_id", F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(F.when(present("rfid_id"), F.col("rfid_id"))).alias("tags"),
        F.countDistinct("log_id").alias("sessions"))


def tag_first_receipt(spark: SparkSession, root: str) -> DataFrame:
    """When and where each tag was first received, and how often it was received.

    min(struct) keeps the earliest row per tag as an ordinary aggregate, so a tag logged very
    often is combined map-side rather than sorted in one task.
    """
    log = (Tables(spark, root)["tag_log"].filter(is_valid())
           .filter(F.col("log_kind").isin("small", "large")))
    first = F.min(F.struct("received_at", "seq", "pos", "log_kind", "log_id", "warehouse_name",
                           "listing_id")).alias("_f")
    g = log.groupBy("rfid_id").agg(first, F.count(F.lit(1)).alias("receipts"))
    return g.select("rfid_id", "_f.seq", "_f.log_kind", "_f.log_id", "_f.warehouse_name",
                    "_f.listing_id", "_f.received_at", "receipts")


def epc_mismatch_report(spark: SparkSession, root: str) -> DataFrame:
    inv = Tables(spark, root)["tag_inventory"]
    return inv.filter(F.col("epc").isNotNull() & (F.col("epc") != F.col("rfid_id"))).select(
        "rfid_id", "epc", "status")


def warehouse_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse names that differ only by surrounding whitespace or case."""
    t = Tables(spark, root)
    names = (t["tag_log"].select("warehouse_name")
             .unionByName(t["handheld_submissions"].select("warehouse_name")))
    per_raw = (names.withColumn("norm", norm_name("warehouse_name"))
               .filter(F.col("norm").isNotNull() & (F.col("norm") != F.lit("")))
               .groupBy("norm", "warehouse_name").agg(F.count(F.lit(1)).alias("n")))
    g = per_raw.groupBy("norm").agg(F.count(F.lit(1)).alias("variants"),
                                    F.sum("n").cast("bigint").alias("rows"))
    return g.filter(F.col("variants") > 1)


def take_submission_batch(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n oldest pending submissions, whole, with their rank among pending rows."""
    s = pending_rows(Tables(spark, root)["handheld_submissions"])
    return take_batch(s.select("seq", "log_id"), n).select(
        "seq", "log_id", F.col("rank").cast("int"))


def explode_handheld_lists(spark: SparkSession, root: str) -> DataFrame:
    s = Tables(spark, root)["handheld_submissions"]
    return explode_tag_list(s, "rfid_list", ["seq"]).select(
        "seq", F.col("pos").cast("int"), "rfid_id")


def inventory_status_counts(spark: SparkSession, root: str) -> DataFrame:
    inv = Tables(spark, root)["tag_inventory"]
    return inv.groupBy("wh_name", "status").agg(F.count(F.lit(1)).alias("rows"),
                                                F.countDistinct("rfid_id").alias("tags"))


def tag_movement_summary(spark: SparkSession, root: str) -> DataFrame:
    log = Tables(spark, root)["tag_log"].filter(present("rfid_id"))
    kind = F.col("log_kind")
    return log.groupBy("rfid_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("received_at").alias("first_seen"), F.max("received_at").alias("last_seen"),
        F.count_if(kind == F.lit("small")).alias("small_rows"),
        F.count_if(kind == F.lit("picking")).alias("picking_rows"),
        F.count_if(kind == F.lit("large")).alias("large_rows"),
        F.countDistinct(F.when(present("warehouse_name"), F.col("warehouse_name"))).alias("warehouses"),
        F.countDistinct(F.when(present("listing_id"), F.col("listing_id"))).alias("listings"),
        F.countDistinct("log_id").alias("submissions"))


def lost_tags(spark: SparkSession, root: str, as_of: str = "2026-07-05 09:00:00",
              days: int = 30) -> DataFrame:
    """Inventory tags with no log row or read since the cutoff (as_of is local time)."""
    t = Tables(spark, root)
    as_of_c = F.lit(as_of).cast("timestamp_ntz")
    cutoff = as_of_c - F.expr(f"make_dt_interval({int(days)}, 0, 0, 0)")
    logs = t["tag_log"].select("rfid_id", F.col("received_at").alias("t"))
    reads = t["tag_reads"].select(F.col("epc").alias("rfid_id"),
                                  parse_read_time("read_timestamp").alias("t"))
    seen = (logs.unionByName(reads).filter(F.col("t").isNotNull() & (F.col("t") <= as_of_c))
            .groupBy("rfid_id").agg(F.max("t").alias("last_seen")))
    inv = t["tag_inventory"].groupBy("rfid_id").agg(F.min("status").alias("status"),
                                                    F.min("wh_name").alias("wh_name"))
    j = inv.join(seen, "rfid_id", "left")
    return j.filter(F.col("last_seen").isNull() | (F.col("last_seen") < cutoff)).select(
        "rfid_id", "last_seen", "status", "wh_name")


def receiving_to_picking_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """Hours from each picking row back to the same tag's latest receipt at or before it.

    An as-of lookup per tag, done per (tag, hour): a running maximum of receipt times inside the
    hour, and the latest receipt of earlier hours from a per-hour summary. No task ever holds all
    rows of one tag.
    """
    log = Tables(spark, root)["tag_log"].filter(present("rfid_id") & F.col("received_at").isNotNull())
    rec = F.col("log_kind").isin("small", "large")
    pick = (F.col("log_kind") == F.lit("picking"))
    rows = log.filter(rec | pick).select(
        "seq", "rfid_id", "received_at", pick.alias("_pick"),
        F.when(rec, F.col("received_at")).alias("_rt"))
    from pyspark.sql import Window
    d = with_chunk(rows, "received_at")
    # receipts sort before picks at the same instant, so "at or before" includes ties
    w = (Window.partitionBy("rfid_id", "_chunk").orderBy(F.col("received_at"), F.col("_pick"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn("_in", F.max("_rt").over(w))
    d = prior_chunk_max(d, ["rfid_id"], F.col("_rt"), "_prior")
    out = d.filter("_pick").withColumn("last_received", F.coalesce("_in", "_prior"))
    hours = (F.unix_micros(F.col("received_at").cast("timestamp"))
             - F.unix_micros(F.col("last_received").cast("timestamp"))) / F.lit(3.6e9)
    return out.select("seq", "rfid_id", "received_at", "last_received",
                      hours.cast("double").alias("hours"))


def ledger_duplicates(spark: SparkSession, root: str) -> DataFrame:
    led = Tables(spark, root)["processed_ledger"]
    g = led.groupBy("log_id", "rfid_id", "log_type").agg(
        F.count(F.lit(1)).alias("copies"), F.min("processed_at").alias("first_processed"),
        F.max("processed_at").alias("last_processed"))
    return g.filter(F.col("copies") > 1)


def ledger_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows that match no tag-log row of their stage (null-safe on every key)."""
    t = Tables(spark, root)
    keys = (t["tag_log"].select(F.col("log_id").alias("_l"), F.col("rfid_id").alias("_r"),
                                stage_type("log_kind").alias("_t")).distinct())
    return _null_safe_join(t["processed_ledger"], keys,
                           [("log_id", "_l"), ("rfid_id", "_r"), ("log_type", "_t")], "left_anti")


def pending_backlog_by_stage(spark: SparkSession, root: str) -> DataFrame:
    """Rows each refresh stage still has pending."""
    from tagflow.operators.prepare import completed_sessions
    t = Tables(spark, root)
    pend = not_in_ledger(pending_rows(t["tag_log"]), t["processed_ledger"])
    kind_stage = (F.when(F.col("log_kind") == "small", F.lit("receive_small"))
                  .when(F.col("log_kind") == "large", F.lit("receive_large"))
                  .when(F.col("log_kind") == "picking", F.lit("apply_picking")))
    parts = [
        pending_rows(t["handheld_submissions"]).select(F.lit("handheld_sync").alias("stage")),
        completed_sessions(t["picking_details"]).select(F.lit("picking_sync").alias("stage")),
        pend.select(kind_stage.alias("stage")).filter(F.col("stage").isNotNull()),
        pending_rows(t["tag_reads"]).select(F.lit("read_sync").alias("stage")),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    stages = ["handheld_sync", "picking_sync", "receive_small", "receive_large", "apply_picking",
              "read_sync"]
    counts = rows.groupBy("stage").agg(F.count(F.lit(1)).alias("rows"))
    # Every stage appears, with zero when it has nothing pending.
    all_stages = spark.createDataFrame([(s,) for s in stages], "stage string")
    return all_stages.join(counts, "stage", "left").select(
        "stage", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def stage_run_history(spark: SparkSession, root: str) -> DataFrame:
    """Each stage of each refresh run as its latest summary tells it, with the attempts made."""
    rows = Tables(spark, root)["refresh_summaries"]
    told = F.struct("status", "pending", "updated", "skipped")
    return rows.groupBy("run_ts", "stage").agg(
        F.max_by(told, "seq").alias("told"), F.count(F.lit(1)).alias("attempts")).select(
        "run_ts", "stage", "told.*", "attempts")
