"""Picking sync: closed picking sessions become picking log rows located by their tour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagflow.functions import instant, local_time, strip_ws
from tagflow.operators.joins import lookup_first, top_one
from tagflow.operators.prepare import (
    assign_ids, awaits_formatting, completed_sessions, explode_tag_list, to_skip_log, to_tag_log,
)
from tagflow.operators.update import mark_formatted
from tagflow.plans.common import DEFAULT_RUN_TS, Tables
from tagflow.plans.receiving import SyncResult, has_tokens, new_skips
from tagflow.schemas import (
    CLOSING_SKU, HANDHELD_SOURCE, LOG_TYPE_PICKING, PICKING_ID_PREFIX, REASON_EMPTY_LIST,
    REASON_UNKNOWN_TOUR,
)

TOUR_COLUMNS = {"listing_id": "tour_listing_id", "room_name_common_area_name": "tour_room"}


def attach_tours(details: DataFrame, tours: DataFrame) -> DataFrame:
    """Each picking row with at most one tour: the lowest-seq row of its exact cleaning_id."""
    return lookup_first(details, tours, "cleaning_id", "seq", TOUR_COLUMNS, prefix="tour_")


def sync_picking(details: DataFrame, tours: DataFrame, skipped: DataFrame,
                 run_ts=DEFAULT_RUN_TS) -> SyncResult:
    """Explode closed picking sessions into picking log rows.

    A closing row whose list has no tag is skipped as 'empty rfid list', one with no tour as
    'unknown cleaning_id'; both stay unformatted. Every row of a handled cleaning_id is marked
    formatted and stamped with the log_id of its highest-seq handled closing row.
    """
    local = local_time(run_ts)
    cand = attach_tours(assign_ids(completed_sessions(details), PICKING_ID_PREFIX), tours)
    cand = cand.withColumn("_has", has_tokens("scanned_rfid_list_str"))
    handled = cand.filter(F.col("_has") & F.col("found"))
    exploded = explode_tag_list(
        handled.select("seq", "log_id", "scanned_rfid_list_str",
                       F.col("tour_listing_id").alias("listing_id"),
                       F.col("tour_room").alias("warehouse_name")),
        "scanned_rfid_list_str", ["seq", "log_id", "warehouse_name", "listing_id"])
    log = to_tag_log(exploded, HANDHELD_SOURCE, local)
    reason = F.when(~F.col("_has"), F.lit(REASON_EMPTY_LIST)).otherwise(F.lit(REASON_UNKNOWN_TOUR))
    rejected = (cand.filter(~(F.col("_has") & F.col("found")))
                    .withColumn("reason", reason).withColumn("received_at", local))
    skips = new_skips(to_skip_log(rejected, LOG_TYPE_PICKING, instant(run_ts)), skipped)
    stamp = top_one(handled.select("cleaning_id", "log_id", "seq"), ["cleaning_id"],
                    [F.col("seq").desc()])
    staging = mark_formatted(details.withColumn("pending", awaits_formatting()), stamp).withColumn(
        "done", F.col("pending") & F.col("is_formatted") & has_tokens("scanned_rfid_list_str"))
    counts = (log.join(handled.select("seq", "cleaning_id"), "seq")
                 .groupBy("cleaning_id").agg(F.count(F.lit(1)).alias("tags")))
    return SyncResult(log, staging, skips, counts)


def sync_picking_sessions(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Picking log rows a picking sync appends for the closed sessions."""
    t = Tables(spark, root)
    return sync_picking(t["picking_details"], t["cleaning_tours"], t["skipped_tags"], run_ts).log


def completed_picking_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Picking rows that close a session and still await formatting."""
    t = Tables(spark, root)
    return completed_sessions(t["picking_details"]).select("seq", "cleaning_id", "log_id")


def lookup_session_tour(spark: SparkSession, root: str) -> DataFrame:
    """Every picking row with exactly one tour attached, or found = false."""
    t = Tables(spark, root)
    j = attach_tours(t["picking_details"], t["cleaning_tours"])
    return j.select("seq", "cleaning_id", "found", "tour_seq",
                    F.col("tour_listing_id").alias("listing_id"),
                    F.col("tour_room").alias("warehouse_name"))


def tour_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Cleaning tours defined more than once, with the row the lookup chooses."""
    t = Tables(spark, root)
    g = (t["cleaning_tours"].filter(F.col("cleaning_id").isNotNull()).groupBy("cleaning_id")
         .agg(F.count(F.lit(1)).alias("rows"),
              F.countDistinct("room_name_common_area_name").alias("rooms"),
              F.countDistinct("listing_id").alias("listings"),
              F.min("seq").alias("chosen_seq")))
    return g.filter(F.col("rows") > 1)


def explode_picking_lists(spark: SparkSession, root: str) -> DataFrame:
    """Every picking row's scanned list as one row per tag token."""
    t = Tables(spark, root)
    return explode_tag_list(t["picking_details"], "scanned_rfid_list_str",
                            ["seq", "cleaning_id", "selected_sku"]).select(
        "seq", F.col("pos").cast("int"), "cleaning_id", "selected_sku", "rfid_id")


def session_linen_by_sku(spark: SparkSession, root: str) -> DataFrame:
    """Linen of each picking session by SKU, with the tags that its closing list misses.

    Only the closing list reaches the inventory. Tags that it alone has form a row without a SKU.
    """
    t = Tables(spark, root)
    name = F.upper(strip_ws("selected_sku"))
    closing = F.col("selected_sku") == F.lit(CLOSING_SKU)
    rows = t["picking_details"].filter(F.col("cleaning_id").isNotNull()
                                       & (closing | ~name.isin("", CLOSING_SKU)))
    tags = explode_tag_list(rows.withColumn("sku_name", F.when(~closing, F.col("selected_sku"))),
                            "scanned_rfid_list_str", ["cleaning_id", "sku_name"])
    tags = tags.groupBy("cleaning_id", "rfid_id").agg(
        F.collect_set("sku_name").alias("skus"), F.bool_or(F.col("sku_name").isNull()).alias("closed"))
    linen = (tags.select("cleaning_id", F.explode_outer("skus").alias("sku_name"), "closed")
             .groupBy("cleaning_id", "sku_name")
             .agg(F.count("*").alias("tags"), F.count_if("closed").alias("closed")))
    return attach_tours(linen, t["cleaning_tours"]).select(
        "cleaning_id", "sku_name", F.col("tour_listing_id").alias("listing_id"),
        F.col("tour_room").alias("warehouse_name"), "tags", "closed",
        (F.col("tags") - F.col("closed")).alias("missing"))
