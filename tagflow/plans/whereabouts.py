"""Where the linen is and was: stays of each tag, daily stock per warehouse, and the stocktake."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tagflow.functions import strip_ws
from tagflow.operators.joins import sku_id
from tagflow.operators.prepare import explode_tag_list, is_valid
from tagflow.operators.sequence import prior_chunk_max
from tagflow.plans.common import Tables
from tagflow.schemas import SKU_IDS, STATUS_PICKING, STATUS_RECEIVING


def location_stays(log: DataFrame) -> DataFrame:
    """Gapless stays of each tag: one row per unbroken time in one place with one status.

    Repeats of a place are first dropped within each tag and day. Only a tag's moves, and one row
    for each day on which it was seen, meet in one task; a tag read all day long is spread by day.
    """
    status = F.when(F.col("log_kind") == "picking", STATUS_PICKING).otherwise(STATUS_RECEIVING)
    seen = log.filter(is_valid()).select(
        "rfid_id", F.col("received_at").alias("valid_from"), "seq",
        F.struct(status.alias("status"), F.col("warehouse_name").alias("wh_name"),
                 "listing_id").alias("place"))
    in_day = Window.partitionBy("rfid_id", F.to_date("valid_from")).orderBy("valid_from", "seq")
    per_tag = Window.partitionBy("rfid_id").orderBy("valid_from")

    def moves(rows: DataFrame, order) -> DataFrame:
        return (rows.withColumn("_before", F.lag("place").over(order))
                .filter(~F.col("place").eqNullSafe(F.col("_before"))).drop("_before"))

    last_of_instant = ~F.lead("valid_from").over(in_day).eqNullSafe(F.col("valid_from"))
    settled = seen.withColumn("_last", last_of_instant).filter("_last").drop("_last")
    stays = moves(moves(settled, in_day), per_tag)
    return stays.select("rfid_id", "valid_from", F.lead("valid_from").over(per_tag).alias("valid_to"),
                        "place.*")


def tag_location_history(spark: SparkSession, root: str) -> DataFrame:
    """Where each tag was and when, rebuilt from the whole tag log."""
    return location_stays(Tables(spark, root)["tag_log"])


def daily_on_hand(log: DataFrame) -> DataFrame:
    """Tags on hand, arrived and departed per warehouse and day, up to the log's last day.

    A tag's newest row of a day decides where it ends that day, so a tag brings at most one row a
    day to its window, and a warehouse one row a day to the running sum.
    """
    valid = log.filter(is_valid()).withColumn("day", F.to_date("received_at"))
    held_at = F.when(F.col("log_kind") != "picking", F.col("warehouse_name"))
    day_ends = valid.groupBy("rfid_id", "day").agg(
        F.max_by(held_at, F.struct("received_at", "seq")).alias("wh"))
    per_tag = Window.partitionBy("rfid_id").orderBy("day")
    changed = (day_ends.select("day", F.col("wh").alias("to"),
                               F.lag("wh").over(per_tag).alias("from"))
               .filter(~F.col("to").eqNullSafe(F.col("from"))))
    sides = F.array(F.struct(F.col("to").alias("warehouse_name"), F.lit(1).alias("came"),
                             F.lit(0).alias("went")),
                    F.struct(F.col("from").alias("warehouse_name"), F.lit(0).alias("came"),
                             F.lit(1).alias("went")))
    daily = (changed.select("day", F.inline(sides)).filter(F.col("warehouse_name").isNotNull())
             .groupBy("warehouse_name", "day")
             .agg(F.sum("came").alias("arrived"), F.sum("went").alias("departed")))
    per_place = Window.partitionBy("warehouse_name").orderBy("day")
    last_day = valid.agg(F.max("day")).scalar()
    levels = (daily.withColumn("on_hand", F.sum(F.col("arrived") - F.col("departed")).over(per_place))
              .withColumn("_until", F.coalesce(F.date_sub(F.lead("day").over(per_place), 1), last_day)))
    # A level holds on the days until the next change; an empty warehouse has no such rows.
    until = F.when(F.col("on_hand") > 0, F.col("_until")).otherwise(F.col("day"))
    days = levels.withColumn("_day", F.explode(F.sequence("day", until)))
    today = F.col("_day") == F.col("day")
    return days.select("warehouse_name", F.col("_day").alias("day"), "on_hand",
                       F.when(today, F.col("arrived")).otherwise(F.lit(0)).alias("arrived"),
                       F.when(today, F.col("departed")).otherwise(F.lit(0)).alias("departed"))


def linen_on_hand_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily stock of tagged linen per warehouse, with arrivals and departures."""
    return daily_on_hand(Tables(spark, root)["tag_log"])


@dataclass
class Stocktake:
    variance: DataFrame   # counted and book quantity per warehouse and SKU
    left_out: DataFrame   # (rfid_id, wh_name, reason): tags in stock that no count includes


def take_stock(inventory: DataFrame, picking: DataFrame, entries: DataFrame, balances: DataFrame,
               sku_map: dict[str, str] = SKU_IDS) -> Stocktake:
    """Compare the tags in stock with the book quantities.

    A tag's SKU is that of the last picking row listing it; a warehouse's id is the one the stock
    form gives for its name, the first in code-point order if there are several.
    """
    listed = explode_tag_list(picking.filter(F.col("selected_sku").isin(list(sku_map))),
                              "scanned_rfid_list_str", ["seq", "selected_sku"])
    skus = listed.groupBy(F.col("rfid_id").alias("_tag")).agg(
        sku_id(F.max_by("selected_sku", "seq"), sku_map).alias("SKU"))
    ids = (entries.select(F.col("warehouse_name").alias("_name"),
                          strip_ws("warehouse_id").alias("_id"))
           .filter(F.col("_id") != "").groupBy("_name").agg(F.min("_id").alias("warehouse_id")))
    stock = (inventory.filter(F.col("status") == STATUS_RECEIVING).select("rfid_id", "wh_name")
             .distinct())
    placed = (stock.join(skus, stock["rfid_id"] == skus["_tag"], "left")
              .join(ids, stock["wh_name"] == ids["_name"], "left"))
    counted = (placed.filter(F.col("SKU").isNotNull() & F.col("warehouse_id").isNotNull())
               .groupBy("warehouse_id", "SKU").agg(F.count_distinct("rfid_id").alias("counted")))
    book = balances.groupBy(F.col("listing_id").alias("warehouse_id"), "SKU").agg(
        F.min_by("current_quantity", "seq").alias("book"))
    none = F.lit(0).cast("bigint")
    both = counted.join(book, ["warehouse_id", "SKU"], "full").select(
        "warehouse_id", "SKU", F.coalesce("counted", none).alias("counted"),
        F.coalesce("book", none).alias("book"))
    reason = (F.when(F.col("SKU").isNull(), F.lit("unknown SKU"))
              .when(F.col("warehouse_id").isNull(), F.lit("unknown warehouse")))
    left_out = placed.select("rfid_id", "wh_name", reason.alias("reason")).filter(
        F.col("reason").isNotNull())
    return Stocktake(both.withColumn("variance", F.col("counted") - F.col("book")), left_out)


def stocktake_variance(spark: SparkSession, root: str) -> DataFrame:
    """Tagged linen in stock against the book quantity, per warehouse and SKU."""
    t = Tables(spark, root)
    return take_stock(t["tag_inventory"], t["picking_details"], t["stock_entries"],
                      t["stock_balances"]).variance


def linen_wash_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Trips of each tagged item out and back, after each of which it is washed.

    Picking takes a tag out, any receiving row brings it in; rows that change neither count for
    nothing. Trips alternate with stays, so their total length is the sum of all times in less the
    sum of all times out. Rows without a time have no place in the order and are left out.
    """
    rows = Tables(spark, root)["tag_log"].filter(
        is_valid() & F.col("received_at").isNotNull()).select(
        "rfid_id", F.col("received_at").alias("at"), "seq", (F.col("log_kind") == "picking").alias("out"))
    rows = rows.withColumn("_chunk", F.to_date("at"))
    before = Window.partitionBy("rfid_id", "_chunk").orderBy("at", "seq", "out")
    rows = prior_chunk_max(rows.withColumn("_lag", F.lag("out").over(before)), ["rfid_id"],
                           F.struct("at", "seq", "out"), "_prior")
    was_out = F.coalesce("_lag", "_prior.out", F.lit(False))
    left, back = F.col("out") & ~was_out, ~F.col("out") & was_out
    micros = F.unix_micros(F.col("at").cast("timestamp")).cast("decimal(20,0)")
    g = rows.groupBy("rfid_id").agg(
        F.count_if(back).alias("cycles"), (F.count_if(left) > F.count_if(back)).alias("_open"),
        F.sum(F.when(back, micros).when(left, -micros).otherwise(0)).alias("_sum"),
        F.max(F.when(back, F.col("at"))).alias("last_returned"),
        F.max(F.when(left, F.col("at"))).alias("_left"), F.max(F.when(left, micros)).alias("_since"))
    total = F.col("_sum") + F.when(F.col("_open"), F.col("_since")).otherwise(0)
    return g.select("rfid_id", "cycles", (total.cast("double") / 3.6e9).alias("hours_out"),
                    "last_returned", F.when(F.col("_open"), F.col("_left")).alias("out_since"))
