"""The refresh in one merge against its stages run one after the other, its plan and its history."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from oracle import rows_of_spark
from tagflow.plans import refresh
from tagflow.plans.audit import inventory_log_drift, stage_run_history
from tagflow.plans.picking import sync_picking
from tagflow.plans.receiving import apply_stage, sync_handheld
from tagflow.sources.tables import read_table

RUN = "2026-07-05 00:00:00"


def one_after_the_other(spark, root):
    """Every stage on the tables that the one before it left, and what each found and applied."""
    t = refresh.refresh_state(spark, root)
    counts = []

    def apply(stage):
        r = apply_stage(t["tag_log"], t["tag_inventory"], t["processed_ledger"], t["skipped_tags"],
                        stage, RUN, t["applied_rows"])
        found = r.summary.first()
        counts.append((found.pending, found.updated, found.invalid))
        t.update(tag_inventory=r.inventory, processed_ledger=t["processed_ledger"].unionByName(r.ledger))

    s = sync_handheld(t["handheld_submissions"], t["skipped_tags"], RUN)
    t["tag_log"] = t["tag_log"].unionByName(refresh.appended_rows(s.log, "small", t["tag_log"]))
    apply("receive_small")
    apply("receive_large")
    s = sync_picking(t["picking_details"], t["cleaning_tours"], t["skipped_tags"], RUN)
    t["tag_log"] = t["tag_log"].unionByName(refresh.appended_rows(s.log, "picking", t["tag_log"]))
    apply("apply_picking")
    return t["tag_inventory"], counts


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_one_merge_equals_the_stages_in_order(spark, data_root, tmp_path, name):
    root, out = os.path.join(data_root, name), str(tmp_path / "out")
    inventory, counts = one_after_the_other(spark, root)
    history = refresh.run_refresh(spark, root, out, RUN).orderBy("seq").collect()
    want = rows_of_spark(inventory)
    assert rows_of_spark(refresh.full_inventory_refresh(spark, root, RUN)) == want
    assert rows_of_spark(read_table(spark, out, "tag_inventory")) == want
    assert [(r.pending, r.updated, r.skipped) for r in history if "sync" not in r.stage] == counts


def test_tables_are_scanned_few_times(spark, sf001):
    refreshed = refresh.full_inventory_refresh(spark, sf001, RUN)
    refreshed.collect()
    plan = refreshed._jdf.queryExecution().executedPlan().toString()
    plan = plan[plan.index("Final Plan"):plan.index("Initial Plan")]
    scans = {name: plan.count(f"/{name}.parquet") for name in [*refresh.STATE_TABLES, "cleaning_tours"]}
    assert scans["tag_log"] and max(scans.values()) <= 3, scans


def test_every_refresh_is_in_the_history(spark, sf001, tmp_path):
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    refresh.run_refresh(spark, sf001, first, RUN)
    refresh.run_refresh(spark, first, second, "2026-07-06 00:00:00")
    before = stage_run_history(spark, sf001).count()
    history = stage_run_history(spark, second)
    assert history.count() == before + 10
    last = history.filter(F.col("run_ts") >= F.lit("2026-07-05").cast("timestamp"))
    assert {(r.stage, r.status) for r in last.collect() if r.run_ts.day == 6} == {
        (stage, "skipped") for stage in refresh.STAGES}
    assert last.filter("status = 'success'").count() >= 3


def test_a_failed_stage_ends_the_history_of_its_run(spark, sf001, tmp_path):
    t = refresh.refresh_state(spark, sf001)
    t["processed_ledger"] = t["processed_ledger"].withColumn(
        "log_id", F.raise_error(F.lit("made up for the test")).cast("string"))
    with pytest.raises(Exception, match="made up"):
        refresh.write_refresh(spark, t, str(tmp_path / "out"), "2026-07-07 00:00:00")
    told = stage_run_history(spark, str(tmp_path / "out")).filter(
        F.col("run_ts") == F.lit("2026-07-07").cast("timestamp")).collect()
    assert {r.stage: r.status for r in told if r.status != "success"} in (
        {"receive_handheld_scans": "error"},
        {"receive_handheld_scans": "error", "sync_handheld_submissions": "skipped"})


def test_a_rebuilt_inventory_follows_its_log(spark, sf001, tmp_path):
    once, twice = str(tmp_path / "once"), str(tmp_path / "twice")
    refresh.run_inventory_rebuild(spark, sf001, once, RUN)
    for name in ("tag_log", "handheld_submissions", "picking_details", "cleaning_tours", "skipped_tags"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{once}/{name}.parquet")
    refresh.run_inventory_rebuild(spark, once, twice, RUN)
    changed = [spark.read.parquet(f"{x}/rebuild_summary.parquet").first()[0] for x in (once, twice)]
    assert changed[0] > 0 == changed[1]
    assert inventory_log_drift(spark, once).count() == 0
    for name in ("processed_ledger", "applied_rows"):
        assert rows_of_spark(read_table(spark, once, name)) == rows_of_spark(read_table(spark, twice, name))
