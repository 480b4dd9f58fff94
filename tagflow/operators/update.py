"""Merges: each returns the next state of a table as a DataFrame.

There is no WHEN NOT MATCHED branch anywhere: unknown keys are never inserted. Every merge is
a left join of the target to one source row per key, followed by column rules that test a
literal match marker, so a matched source row with NULL fields is not taken for a miss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tagflow.functions import inventory_time_text
from tagflow.schemas import (
    HANDHELD_SOURCE, STATUS_PICKING, STATUS_RECEIVING, TICK, TICK_COLUMN,
)
from tagflow.operators.prepare import is_open, movement_sign

INVENTORY_COLUMNS = ["rfid_id", "status", "epc", "hardwareKey", "read_timestamp",
                     "listing_id", "wh_name"]


def merge_tag_state(inventory: DataFrame, winners: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Update-only merge on rfid_id. `rules` give new values over winner columns `w_*`
    and current inventory columns; unmatched rows and unnamed columns stay as they are."""
    w = winners.select(*[F.col(c).alias("w_" + c) for c in winners.columns],
                       F.lit(True).alias("_hit"))
    j = inventory.join(w, inventory["rfid_id"] == w["w_rfid_id"], "left")
    hit = F.col("_hit").isNotNull()
    out = []
    for c in INVENTORY_COLUMNS:
        if c in rules:
            out.append(F.when(hit, rules[c]).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def receiving_rules(hardware_key: Column | None = None) -> dict[str, Column]:
    """Column rules of a receiving merge. hardware_key defaults to the handheld source."""
    return {
        "status": F.lit(STATUS_RECEIVING),
        "epc": F.col("w_rfid_id"),
        "hardwareKey": hardware_key if hardware_key is not None else F.lit(HANDHELD_SOURCE),
        "read_timestamp": inventory_time_text("w_received_at"),
        "listing_id": F.col("w_listing_id"),
        "wh_name": F.col("w_warehouse_name"),
    }


def picking_rules() -> dict[str, Column]:
    """Column rules of a picking merge: status Picking, an existing epc is kept."""
    return {
        "status": F.lit(STATUS_PICKING),
        "epc": F.coalesce(F.col("epc"), F.col("w_rfid_id")),
        "hardwareKey": F.col("w_source"),
        "read_timestamp": inventory_time_text("w_received_at"),
        "listing_id": F.col("w_listing_id"),
        "wh_name": F.col("w_warehouse_name"),
    }


def merge_receiving(inventory: DataFrame, winners: DataFrame, from_reader: bool = False) -> DataFrame:
    """Receiving merge: handheld rows stamp 'AppSheet', fixed-reader rows their reader."""
    hk = F.col("w_hardwareKey") if from_reader else None
    return merge_tag_state(inventory, winners, receiving_rules(hk))


def merge_picking(inventory: DataFrame, winners: DataFrame) -> DataFrame:
    return merge_tag_state(inventory, winners, picking_rules())


def record_processed(valid: DataFrame, log_type: str | Column, processed_at: Column) -> DataFrame:
    """Ledger rows (log_id, rfid_id, log_type, processed_at) for applied log rows."""
    log_type = F.lit(log_type) if isinstance(log_type, str) else log_type
    return valid.select("log_id", "rfid_id", log_type.alias("log_type"),
                        processed_at.cast("timestamp").alias("processed_at"))


def new_entries(rows: DataFrame, existing: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of `rows` with no null-safe equal in `existing` on `keys`, one per distinct key."""
    ex = existing.select(*[F.col(k).alias("_e_" + k) for k in keys]).distinct()
    cond = None
    for k in keys:
        c = rows[k].eqNullSafe(ex["_e_" + k])
        cond = c if cond is None else cond & c
    return rows.join(ex, cond, "left_anti")


def mark_processed(staging: DataFrame, done: DataFrame, key: str, flag: str = "processed") -> DataFrame:
    """Set the flag to true on staging rows whose key is in `done`."""
    keys = done.select(F.col(key).alias("_dk")).distinct().withColumn("_hit", F.lit(True))
    j = staging.join(keys, staging[key] == keys["_dk"], "left")
    return j.select(*[F.when(F.col("_hit").isNotNull(), F.lit(True)).otherwise(F.col(flag)).alias(flag)
                      if c == flag else F.col(c) for c in staging.columns])


def mark_formatted(staging: DataFrame, handled: DataFrame) -> DataFrame:
    """On every row of a handled cleaning_id: formatted, not processing, log_id stamped.

    `handled` holds (cleaning_id, log_id) with one row per cleaning_id.
    """
    h = handled.select(F.col("cleaning_id").alias("_cid"), F.col("log_id").alias("_lid"),
                       F.lit(True).alias("_hit"))
    j = staging.join(h, staging["cleaning_id"] == h["_cid"], "left")
    hit = F.col("_hit").isNotNull()
    rules = {"is_formatted": F.lit(True), "is_processing": F.lit(False), "log_id": F.col("_lid")}
    return j.select(*[F.when(hit, rules[c]).otherwise(F.col(c)).alias(c) if c in rules else F.col(c)
                      for c in staging.columns])


def tick_entries(entries: DataFrame, tick_col: str = TICK_COLUMN) -> DataFrame:
    """Tick open entries of a known category, whether or not a balance matched."""
    cond = is_open(tick_col) & movement_sign("category").isNotNull()
    return entries.withColumn(tick_col, F.when(cond, F.lit(TICK)).otherwise(F.col(tick_col)))


def apply_deltas(stock: DataFrame, deltas: DataFrame, run_date: Column,
                 first_match_only: bool = False) -> DataFrame:
    """Add net deltas to balances keyed by (listing_id, SKU); NULL counts as 0.

    Matched rows are dated run_date even when the delta is 0. With first_match_only only the
    lowest-seq row of a key changes (the sheet form). Nothing is inserted.
    """
    d = deltas.select(F.col("warehouse_id").alias("_wh"), F.col("SKU").alias("_sku"),
                      F.col("delta").alias("_delta"))
    target = stock
    if first_match_only:
        w = Window.partitionBy("listing_id", "SKU").orderBy(F.col("seq").asc())
        target = stock.withColumn("_first", F.row_number().over(w) == 1)
    j = target.join(d, (target["listing_id"] == d["_wh"]) & (target["SKU"] == d["_sku"]), "left")
    hit = F.col("_delta").isNotNull()
    if first_match_only:
        hit = hit & F.col("_first")
    return j.select(
        "seq", "listing_id", "SKU",
        F.when(hit, F.coalesce(F.col("current_quantity"), F.lit(0)) + F.col("_delta"))
         .otherwise(F.col("current_quantity")).cast("bigint").alias("current_quantity"),
        F.when(hit, run_date).otherwise(F.col("recorded_at")).alias("recorded_at"))
