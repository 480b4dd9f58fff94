"""Plan checks: no row-at-a-time Python, no Cartesian or nested-loop joins, top-1 per key
limited before the shuffle, and projections reaching the Parquet scan."""

from __future__ import annotations

import pytest

from tagflow.jobs import JOBS

# Jobs that run their work before returning a stored table; their inner plans are tested
# through the batch jobs they reuse.
RUNNERS = {"stream_inventory_refresh", "stream_reader_messages", "drain_backlog_capped"}
BANNED = ["BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(JOBS) - RUNNERS))
def test_no_banned_operators(spark, sf001, name):
    plan = _plan(JOBS[name](spark, sf001))
    for op in BANNED:
        assert op not in plan, f"{name} plans {op}"


@pytest.mark.parametrize("name", ["latest_per_tag", "receive_handheld_scans", "sync_reads_latest"])
def test_top_one_is_limited_before_the_shuffle(spark, sf001, name):
    assert "WindowGroupLimit" in _plan(JOBS[name](spark, sf001))


def test_scan_reads_only_needed_columns(spark, sf001):
    df = JOBS["epc_mismatch_report"](spark, sf001)
    df.explain("formatted")
    plan = _plan(df)
    assert "ReadSchema: struct<rfid_id:string,status:string,epc:string>" in plan


def test_pending_filter_reaches_the_scan(spark, sf001):
    plan = _plan(JOBS["take_submission_batch"](spark, sf001))
    assert "PushedFilters: [IsNotNull(processed), Not(EqualTo(processed,true))]" in plan
    assert "ReadSchema: struct<seq:bigint,log_id:string,processed:boolean>" in plan


@pytest.mark.parametrize("name", ["bridge_reads_to_gate_log", "reads_per_site_day"])
def test_site_joins_give_the_same_rows_as_shuffle_joins(spark, sf001, name):
    def rows(df):
        return sorted(tuple((x is None, str(x)) for x in r) for r in df.collect())

    want = rows(JOBS[name](spark, sf001))
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    old = {k: spark.conf.get(k) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        df = JOBS[name](spark, sf001)
        assert "BroadcastHashJoin" not in _plan(df)
        assert rows(df) == want
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
