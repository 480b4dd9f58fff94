"""Hand-worked cases of tag stays, daily stock and the stocktake. All tags and names are made up."""

from __future__ import annotations

import datetime as dt

from tagflow.plans.whereabouts import daily_on_hand, location_stays, take_stock
from tagflow.schemas import PICKING_DETAILS, STOCK_BALANCES, STOCK_ENTRIES, TAG_INVENTORY, TAG_LOG


def at(day: int, hour: int = 9) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour)


def log(spark, *rows):
    """Tag-log rows from (kind, tag, warehouse, time), in seq order."""
    return spark.createDataFrame(
        [(seq, 0, kind, f"s{seq}", tag, wh, "L", None, None, time, False)
         for seq, (kind, tag, wh, time) in enumerate(rows)], TAG_LOG)


def test_stays_join_repeats_and_split_on_return(spark):
    got = location_stays(log(
        spark, ("small", "A", "North", at(1)), ("large", "A", "North", at(1, 12)),
        ("small", "A", "South", at(2)), ("small", "A", "East", at(2)),   # the later row counts
        ("small", "A", "North", at(4)), ("picking", "A", "North", at(4, 10)),
        ("small", "A", "", at(5)), ("small", None, "North", at(5))))
    assert sorted((r.valid_from, r.valid_to, r.status, r.wh_name) for r in got.collect()) == [
        (at(1), at(2), "receiving", "North"), (at(2), at(4), "receiving", "East"),
        (at(4), at(4, 10), "receiving", "North"), (at(4, 10), None, "Picking", "North")]


def test_daily_stock_fills_quiet_days(spark):
    got = daily_on_hand(log(
        spark, ("small", "A", "North", at(1)), ("small", "B", "North", at(1)),
        ("small", "A", "South", at(3)), ("picking", "B", "North", at(4)),
        ("small", "C", "South", at(5)), ("picking", "C", "South", at(5, 10))))
    assert sorted((r.warehouse_name, r.day.day, r.on_hand, r.arrived, r.departed)
                  for r in got.collect()) == [
        ("North", 1, 2, 2, 0), ("North", 2, 2, 0, 0), ("North", 3, 1, 0, 1), ("North", 4, 0, 0, 1),
        ("South", 3, 1, 1, 0), ("South", 4, 1, 0, 0), ("South", 5, 1, 0, 0)]


def test_empty_log_gives_no_rows(spark):
    empty = spark.createDataFrame([], TAG_LOG)
    assert location_stays(empty).count() == daily_on_hand(empty).count() == 0


def test_stocktake(spark):
    inventory = spark.createDataFrame(
        [(tag, status, None, None, None, None, wh) for tag, status, wh in [
            ("A", "receiving", "North"), ("A", "receiving", "North"), ("B", "receiving", "North"),
            ("C", "Picking", "North"), ("D", "receiving", "Nowhere"), ("E", "receiving", "North")]],
        TAG_INVENTORY)
    picking = spark.createDataFrame(
        [(1, None, "c", "BathMat", "A, B,C,D", True, False),
         (2, None, "c", "HandTowel", " B ", True, False),
         (3, None, "c", "END", "A,E", True, False)], PICKING_DETAILS)
    blank = dict.fromkeys(STOCK_ENTRIES.fieldNames())
    entries = spark.createDataFrame(
        [tuple((blank | {"warehouse_name": "North", "warehouse_id": i}).values())
         for i in ("W2", " W1 ", " ", None)], STOCK_ENTRIES)
    balances = spark.createDataFrame(
        [(1, "W1", "402117", 5, None), (2, "W1", "402117", 9, None), (3, "W9", "402118", None, None)],
        STOCK_BALANCES)
    done = take_stock(inventory, picking, entries, balances)
    assert sorted(map(tuple, done.variance.collect())) == [
        ("W1", "402117", 1, 5, -4), ("W1", "402119", 1, 0, 1), ("W9", "402118", 0, 0, 0)]
    assert sorted((r.rfid_id, r.reason) for r in done.left_out.collect()) == [
        ("D", "unknown warehouse"), ("E", "unknown SKU")]
