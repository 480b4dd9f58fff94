"""The writing read syncs: a second run over what the first wrote changes nothing."""

from __future__ import annotations

import os

from tagflow.jobs import main
from tagflow.plans.gate_messages import run_staged_reads
from tagflow.plans.readers import run_read_log, run_read_sync, sync_reads_by_id, sync_reads_latest
from tagflow.schemas import READ_LOG, TABLES


def test_second_read_sync_changes_nothing(spark, tmp_path):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    once, twice = str(tmp_path / "once"), str(tmp_path / "twice")
    run_read_sync(spark, source, once)
    run_read_sync(spark, once, twice)

    def rows(folder, table):
        return sorted(map(str, spark.read.parquet(f"{folder}/{table}.parquet").collect()))
    new = sync_reads_latest(spark, source).count()
    assert len(rows(once, "read_log")) == len(rows(source, "read_log")) + new > new > 0
    for table in ("read_log", "tag_reads"):
        assert rows(once, table) == rows(twice, table)


def test_reads_are_logged_once_per_id(spark, tmp_path):
    source, out = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), str(tmp_path)

    def logged():
        return sorted(r.id for r in spark.read.parquet(f"{out}/read_log.parquet").collect())

    known = spark.read.schema(READ_LOG).parquet(f"{source}/read_log.parquet")
    want = sorted(r.id for r in sync_reads_by_id(spark, source, read_log=known).collect())
    reader = spark.read.parquet(f"{source}/tag_reads.parquet").filter("not processed").first().hardwareKey
    run_read_log(spark, source, out, "2026-07-05 00:00:00", reader)
    some = logged()
    run_read_log(spark, source, out, "2026-07-05 00:00:00", reader)  # the same run again
    assert logged() == some and 0 < len(some) < len(want)
    for time in ("2026-07-05 00:05:00", "2026-07-05 00:10:00"):
        run_read_log(spark, source, out, time)
        assert logged() == want


def test_staged_reads_reach_the_inventory_once(spark, tmp_path):
    source, once, twice = (str(tmp_path / n) for n in ("source", "once", "twice"))
    read = ("2026-03-01T12:00:00", "R1")  # all ids below are made up
    tables = {
        "tag_reads": [(i, name, *read, tag, "C", "1", "1", "24", False, False)
                      for i, (name, tag) in enumerate([("r1", "A"), (None, "B"), ("r2", None), ("r1", "A")])],
        "reader_sites": [("R1", "L1", "North")], "tag_log": [], "processed_ledger": [],
        "tag_inventory": [(t, "initial", None, None, None, None, None) for t in "ABC"],
        "skipped_tags": []}
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{source}/{name}.parquet")
    run_staged_reads(spark, source, once)
    spark.read.parquet(f"{source}/tag_reads.parquet").write.parquet(f"{once}/tag_reads.parquet")
    run_staged_reads(spark, once, twice)
    for name in ("read_log", "tag_log", "tag_inventory", "processed_ledger", "skipped_tags"):
        a, b = (sorted(map(str, spark.read.parquet(f"{x}/{name}.parquet").collect())) for x in (once, twice))
        assert a == b and a, name
    told = [tuple(spark.read.parquet(f"{x}/staged_reads_summary.parquet").first()) for x in (once, twice)]
    assert told == [(2, 1, 1), (0, 0, 0)]
    state = {r.rfid_id: r.status for r in spark.read.parquet(f"{twice}/tag_inventory.parquet").collect()}
    assert state == {"A": "receiving", "B": "initial", "C": "initial"}


def test_command_line_refuses_a_wrong_number_of_arguments(capsys):
    assert main(["run_read_log", "tables"]) == main(["tag_buffer", "a", "b", "c"]) == main([]) == 2
    assert "run_staged_reads" in capsys.readouterr().out
