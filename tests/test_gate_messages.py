"""A message of a fixed reader changes its tags' state, once. All ids below are made up."""

from __future__ import annotations

import datetime as dt
import json

from tagflow.plans.gate_messages import run_reader_messages
from tagflow.schemas import TABLES

TABLES_CHANGED = ["tag_log", "tag_inventory", "processed_ledger", "skipped_tags", "applied_rows"]


def message(reader, *tags):
    return json.dumps({"commandCode": "C", "hardwareKey": reader, "tagRecNums": "1",
                       "tagRecords": [{"Epc": t} for t in tags]})


def test_messages_reach_the_inventory_once(spark, tmp_path):
    source, once, twice = (str(tmp_path / n) for n in ("source", "once", "twice"))
    noon = dt.datetime(2026, 3, 1, 12)
    tables = {
        "reader_messages": [(1, noon, message("R1", "A", None, "Z")), (2, noon, message("R9", "B")),
                            (3, noon, "{ cut off")],
        "reader_sites": [("R1", "L1", "North")],
        "tag_inventory": [(t, "initial", None, None, None, None, None) for t in "ABC"],
        "tag_log": [(7, 0, "large", None, "C", "South", "L2", None, "R2", noon, False)],
        "processed_ledger": [], "skipped_tags": []}

    def store(folder, name, rows):
        spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{folder}/{name}.parquet")

    def rows(folder, name):
        return sorted(map(str, spark.read.parquet(f"{folder}/{name}.parquet").collect()))

    for name, content in tables.items():
        store(source, name, content)
    run_reader_messages(spark, source, once)
    state = {r.rfid_id: (r.status, r.wh_name, r.hardwareKey)
             for r in spark.read.parquet(f"{once}/tag_inventory.parquet").collect()}
    assert state == {"A": ("receiving", "North", "R1"), "B": ("initial", None, None),
                     "C": ("receiving", "South", "R2")}
    assert len(rows(once, "tag_log")) == 5 and len(rows(once, "skipped_tags")) == 2
    assert len(rows(once, "staged_reads")) == 4 and len(rows(once, "rejected_messages")) == 1

    store(once, "reader_messages", tables["reader_messages"])   # all delivered again
    run_reader_messages(spark, once, twice)
    for name in TABLES_CHANGED:
        assert rows(once, name) == rows(twice, name), name
