"""The drain leaves the inventory of one refresh, applies every row once and then finds no work."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from oracle import rows_of_spark
from tagflow.plans import drain, refresh
from tagflow.plans.common import Tables
from tagflow.schemas import TABLES
from tagflow.sources.tables import table_path


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_drain_equals_one_refresh(spark, data_root, tmp_path, name):
    root = os.path.join(data_root, name)
    tables = drain.drain_backlog(spark, root, str(tmp_path / "runs"))
    want = refresh.full_inventory_refresh(spark, root)
    assert rows_of_spark(tables["tag_inventory"]) == rows_of_spark(want)
    runs = tables["refresh_summaries"].filter(F.col("run_ts") == F.lit("2026-07-05").cast("timestamp"))
    updated = [r.updated for r in runs.orderBy("seq").collect()]
    assert len(updated) == 10 and sum(updated[:5]) > 0 == sum(updated[5:])


def made_up_tables(spark, root):
    """Two tags without log ids and a session closed twice, made up for the test."""
    day = dt.datetime(2026, 3, 1)
    rows = {
        "tag_log": [(i, 0, "small", None, "A", f"wh{i}", "L1", "AppSheet", None,
                     day + dt.timedelta(days=i), False) for i in (1, 2)],
        "picking_details": [(1, "p1", "c1", "END", "B,C", False, False),
                            (2, "p2", "c1", "END", "D,E", False, False)],
        "cleaning_tours": [(1, "c1", "L9", "room")],
        "tag_inventory": [(t, "initial", None, None, None, None, None) for t in "ABCDE"],
    }
    for name in [*refresh.STATE_TABLES, "cleaning_tours"]:
        if name != "applied_rows":
            spark.createDataFrame(rows.get(name, []), TABLES[name]).write.parquet(
                table_path(root, name))


def test_rows_without_ids_and_twice_closed_sessions_are_applied_once(spark, tmp_path):
    root, first, second = (str(tmp_path / x) for x in ("tables", "first", "second"))
    made_up_tables(spark, root)
    tables = drain.drain_backlog(spark, root, str(tmp_path / "runs"))
    got = {r.rfid_id: (r.status, r.wh_name) for r in tables["tag_inventory"].collect()}
    assert got == {"A": ("receiving", "wh2")} | dict.fromkeys("BCDE", ("Picking", "room"))
    refresh.run_refresh(spark, root, first)
    newer = Tables(spark, first)["tag_inventory"].withColumn("wh_name", F.lit("newer"))
    newer.write.parquet(table_path(second, "tag_inventory"))
    t = refresh.refresh_state(spark, first) | {"tag_inventory": Tables(spark, second)["tag_inventory"]}
    refresh.write_refresh(spark, t, str(tmp_path / "third"))
    again = Tables(spark, str(tmp_path / "third"))["tag_inventory"]
    assert {r.wh_name for r in again.collect()} == {"newer"}

