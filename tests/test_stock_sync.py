"""The writing stock sync: a second run over what the first wrote changes nothing."""

from __future__ import annotations

import os

from tagflow.plans.stock import run_stock_sync, unmatched_stock_deltas
from tagflow.sources.tables import export_sheet


def test_second_stock_sync_changes_nothing(spark, tmp_path):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    once, twice = str(tmp_path / "once"), str(tmp_path / "twice")
    run_stock_sync(spark, source, once)
    run_stock_sync(spark, once, twice)

    def rows(folder, table):
        return sorted(map(str, spark.read.parquet(f"{folder}/{table}.parquet").collect()))
    assert rows(once, "stock_balances") != rows(source, "stock_balances")
    for table in ("stock_balances", "stock_entries"):
        assert rows(once, table) == rows(twice, table)
    told = [spark.read.parquet(f"{x}/stock_sync_summary.parquet").first()[0] for x in (once, twice)]
    assert told[0] > 0 == told[1]
    want = sorted(map(str, unmatched_stock_deltas(spark, source).select("SKU", "delta").collect()))
    got = spark.read.parquet(f"{once}/unmatched_deltas.parquet").select("SKU", "delta").collect()
    assert sorted(map(str, got)) == want and rows(twice, "unmatched_deltas") == []


def test_stock_sync_from_a_sheet(spark, tmp_path):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    entries = spark.read.parquet(f"{source}/stock_entries.parquet")
    export_sheet(entries.select(*reversed(entries.columns)), str(tmp_path / "sheet"))
    run_stock_sync(spark, source, str(tmp_path / "table"))
    run_stock_sync(spark, source, str(tmp_path / "form"), sheet=str(tmp_path / "sheet"))
    stock = [sorted(map(str, spark.read.parquet(str(tmp_path / n / "stock_balances.parquet")).collect()))
             for n in ("table", "form")]
    assert stock[0] == stock[1]
