"""Stock sync: the wide stock-movement form becomes signed deltas added to SKU balances."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tagflow.functions import local_date, parse_entry_date, parse_quantity, strip_ws
from tagflow.operators.joins import map_skus
from tagflow.operators.prepare import (
    is_open, movement_sign, open_entries, unpivot_cells, unpivot_entries,
)
from tagflow.operators.update import apply_deltas, tick_entries
from tagflow.plans.common import DEFAULT_RUN_TS, Tables
from tagflow.schemas import (
    ENTRY_ID_COLUMNS, INBOUND_CATEGORIES, OUTBOUND_CATEGORIES, SKU_IDS, STOCK_ENTRIES,
)
from tagflow.sources.tables import export_sheet, scan_sheet, table_path


@dataclass
class StockResult:
    stock: DataFrame        # next balance snapshot
    entries: DataFrame      # the form with applied entries ticked
    vertical: DataFrame     # long form of all entries
    unmatched: DataFrame    # deltas no balance row received
    matched_cells: DataFrame  # one row: entry cells whose key matched a balance


def signed_movements(entries: DataFrame, sku_map: dict[str, str] = SKU_IDS) -> DataFrame:
    """Open entries of a known category, one row per mapped SKU cell with sign and qty."""
    cells = unpivot_entries(open_entries(entries)).withColumn("sign", movement_sign("category"))
    return map_skus(cells, sku_map)


def net_deltas(movements: DataFrame) -> DataFrame:
    """Sum of sign * qty per (warehouse_id, SKU), keeping groups that net to zero."""
    return movements.groupBy("warehouse_id", "SKU").agg(
        F.sum(F.col("sign") * F.col("qty")).cast("bigint").alias("delta"),
        F.count(F.lit(1)).alias("cells"))


def balance_keys(stock: DataFrame) -> DataFrame:
    return stock.select(F.col("listing_id").alias("_wh"), F.col("SKU").alias("_sku")).distinct()


def unmatched(deltas: DataFrame, stock: DataFrame) -> DataFrame:
    k = balance_keys(stock)
    return deltas.join(k, (deltas["warehouse_id"] == k["_wh"]) & (deltas["SKU"] == k["_sku"]),
                       "left_anti")


def sync_stock(entries: DataFrame, stock: DataFrame, run_ts=DEFAULT_RUN_TS,
               sku_map: dict[str, str] = SKU_IDS, first_match_only: bool = False) -> StockResult:
    """Apply open entries to balances, tick them, and rebuild the long form of all entries."""
    moves = signed_movements(entries, sku_map)
    deltas = net_deltas(moves)
    nxt = apply_deltas(stock, deltas, local_date(run_ts), first_match_only)
    k = balance_keys(stock)
    matched = moves.join(k, (moves["warehouse_id"] == k["_wh"]) & (moves["SKU"] == k["_sku"]),
                         "left_semi").agg(F.count(F.lit(1)).alias("updated_stock_rows"))
    return StockResult(nxt, tick_entries(entries), unpivot_entries(entries),
                       unmatched(deltas, stock), matched)


def sync_stock_entries(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Balances after adding the open entries' net deltas to every matching row."""
    t = Tables(spark, root)
    return sync_stock(t["stock_entries"], t["stock_balances"], run_ts).stock


def load_stock_form(spark: SparkSession, path: str) -> DataFrame:
    """The stock form from a sheet export: columns by header name, every cell as its exact text."""
    return scan_sheet(spark, path, STOCK_ENTRIES)


def run_stock_sync(spark: SparkSession, root: str, out: str, run_ts=DEFAULT_RUN_TS,
                   sheet: str | None = None) -> None:
    """Apply the open entries and write the balances, ticked entries and vertical sheet to `out`.

    `out` is a new folder; the tables in `root` stay as they are. Go on from `out`: its entries
    are ticked, so that a next run adds none of them again. `out` also tells what the run did:
    `unmatched_deltas` lists what no balance took, `stock_sync_summary` counts the entry cells that
    one did. With `sheet`, the entries come from
    that sheet export instead of the table.
    """
    t = Tables(spark, root)
    entries = load_stock_form(spark, sheet) if sheet else t["stock_entries"]
    done = sync_stock(entries, t["stock_balances"], run_ts)
    done.stock.write.parquet(table_path(out, "stock_balances"))
    done.entries.write.parquet(table_path(out, "stock_entries"))
    done.unmatched.write.parquet(table_path(out, "unmatched_deltas"))
    done.matched_cells.write.parquet(table_path(out, "stock_sync_summary"))
    export_sheet(vertical_sheet(entries), f"{out}/vertical_sheet")


def apply_stock_sheet_first_match(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Sheet form: only the lowest-seq balance row of each key receives its delta."""
    t = Tables(spark, root)
    return sync_stock(t["stock_entries"], t["stock_balances"], run_ts, first_match_only=True).stock


def unpivot_stock_entries(spark: SparkSession, root: str) -> DataFrame:
    """Long form of all known-category entries: one row per non-zero SKU cell."""
    return unpivot_entries(Tables(spark, root)["stock_entries"])


def vertical_sheet(entries: DataFrame) -> DataFrame:
    v = unpivot_entries(entries)
    return v.select(*ENTRY_ID_COLUMNS, "sku_name", F.col("qty").cast("string").alias("qty"))


def export_vertical_sheet(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Rows of the vertical sheet; with out_path the sheet file is overwritten with them."""
    rows = vertical_sheet(Tables(spark, root)["stock_entries"])
    if out_path is not None:
        export_sheet(rows, out_path)
    return rows


def bad_quantity_cells(spark: SparkSession, root: str) -> DataFrame:
    """Cells that are not blank yet do not parse as a whole quantity."""
    cells = unpivot_cells(Tables(spark, root)["stock_entries"])
    bad = (strip_ws("cell") != F.lit("")) & parse_quantity("cell").isNull()
    return cells.filter(bad).select("transaction_id", "warehouse_id", "category", "sku_name",
                                    "cell")


def net_stock_deltas(spark: SparkSession, root: str) -> DataFrame:
    return net_deltas(signed_movements(Tables(spark, root)["stock_entries"]))


def unmatched_stock_deltas(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return unmatched(net_deltas(signed_movements(t["stock_entries"])), t["stock_balances"])


def open_stock_entries(spark: SparkSession, root: str) -> DataFrame:
    e = Tables(spark, root)["stock_entries"]
    sign = movement_sign("category")
    return e.filter(is_open()).select("transaction_id", "warehouse_id", "category",
                                      sign.isNotNull().alias("known"), sign.alias("sign"))


def tick_stock_entries(spark: SparkSession, root: str) -> DataFrame:
    e = Tables(spark, root)["stock_entries"]
    return tick_entries(e).select("transaction_id", "category", "tick")


def parse_entry_dates(spark: SparkSession, root: str) -> DataFrame:
    e = Tables(spark, root)["stock_entries"]
    ts = parse_entry_date("entry_date")
    return e.select("transaction_id", "entry_date", ts.alias("entry_ts"),
                    ts.isNotNull().alias("ok"))


def daily_movements(entries: DataFrame) -> DataFrame:
    v = unpivot_entries(entries).withColumn("day", F.to_date(parse_entry_date("entry_date")))
    inbound = F.when(F.col("category").isin(INBOUND_CATEGORIES), F.col("qty"))
    outbound = F.when(F.col("category").isin(OUTBOUND_CATEGORIES), F.col("qty"))
    g = v.groupBy("warehouse_id", "sku_name", "day").agg(
        F.coalesce(F.sum(inbound), F.lit(0)).cast("bigint").alias("inbound"),
        F.coalesce(F.sum(outbound), F.lit(0)).cast("bigint").alias("outbound"),
        F.countDistinct("transaction_id").alias("entries"))
    return g.select("warehouse_id", "sku_name", "day", "inbound", "outbound",
                    (F.col("inbound") - F.col("outbound")).alias("net"), "entries")


def daily_stock_movements(spark: SparkSession, root: str) -> DataFrame:
    """Inbound, outbound and net quantity per warehouse, SKU and entry day."""
    return daily_movements(Tables(spark, root)["stock_entries"])


def running_stock_balance(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative net movement per warehouse and SKU by entry day.

    The window runs over one row per (warehouse, SKU, day) after aggregation, so a partition
    holds at most one row per day of one warehouse and SKU.
    """
    d = daily_movements(Tables(spark, root)["stock_entries"]).filter(F.col("day").isNotNull())
    w = (Window.partitionBy("warehouse_id", "sku_name").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return d.select("warehouse_id", "sku_name", "day", "net",
                    F.sum("net").over(w).cast("bigint").alias("cumulative"))


def duplicate_stock_entries(spark: SparkSession, root: str) -> DataFrame:
    """Entries saved more than once, and whether the copies are identical."""
    e = Tables(spark, root)["stock_entries"]
    row = F.to_json(F.struct(*[F.col(c) for c in e.columns]))
    g = e.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("copies"),
                                        F.countDistinct(row).alias("_variants"))
    return g.filter(F.col("copies") > 1).select(
        "transaction_id", "copies", (F.col("_variants") == 1).alias("identical"))


def balance_key_conflicts(spark: SparkSession, root: str, sku_map: dict[str, str] = SKU_IDS) -> DataFrame:
    """Balance keys held by several rows, and rows whose SKU id is outside the map."""
    s = Tables(spark, root)["stock_balances"]
    mapped = F.col("SKU").isin(list(sku_map.values()))
    g = s.groupBy("listing_id", "SKU").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.coalesce("current_quantity", F.lit(0))), F.lit(0)).cast("bigint").alias("total"),
        F.count_if(F.col("current_quantity").isNull()).alias("null_quantities"))
    g = g.withColumn("mapped", mapped)
    return g.filter((F.col("rows") > 1) | ~F.col("mapped"))
