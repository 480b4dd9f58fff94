"""Properties: a second refresh changes nothing, results ignore partitioning, merges keep the
inventory's keys, and the text rules agree with Python's own string handling."""

from __future__ import annotations

import os

import pytest
from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from oracle import rows_of_spark
from tagflow.functions import parse_quantity, strip_ws, tag_tokens
from tagflow.jobs import JOBS
from tagflow.plans import refresh
from tagflow.sources.tables import read_table

RUN = "2026-07-05 00:00:00"


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_second_refresh_changes_no_table(spark, data_root, tmp_path, name):
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    refresh.run_refresh(spark, os.path.join(data_root, name), first, RUN)
    refresh.run_refresh(spark, first, second, RUN)
    for name in refresh.STATE_TABLES:
        a = rows_of_spark(read_table(spark, first, name))
        b = rows_of_spark(read_table(spark, second, name))
        assert a == b, name


def test_refresh_written_equals_lazy(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    summary = refresh.run_refresh(spark, sf001, out, RUN)
    assert [r.stage for r in summary.orderBy("seq").collect()] == [
        "sync_handheld_submissions", "receive_handheld_scans", "receive_gate_scans",
        "sync_picking_sessions", "apply_picking_scans"]
    lazy = refresh.full_inventory_refresh(spark, sf001, RUN)
    assert rows_of_spark(read_table(spark, out, "tag_inventory")) == rows_of_spark(lazy)


def test_merges_keep_inventory_keys(spark, sf001):
    inv = spark.read.parquet(os.path.join(sf001, "tag_inventory.parquet")).select("rfid_id")
    for name in ("receive_handheld_scans", "receive_gate_scans", "apply_picking_scans",
                 "full_inventory_refresh"):
        assert rows_of_spark(JOBS[name](spark, sf001).select("rfid_id")) == rows_of_spark(inv), name


def test_results_ignore_partitioning(spark, data_root):
    root = os.path.join(data_root, "odd")
    names = ["latest_per_tag", "read_sessions_by_gap", "receiving_to_picking_turnaround",
             "sync_stock_entries", "reader_silence_gaps"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = {n: rows_of_spark(JOBS[n](spark, root)) for n in names}
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = {n: rows_of_spark(JOBS[n](spark, root)) for n in names}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


WS = [chr(c) for c in range(0x110000) if chr(c).isspace()]
TEXT = st.text(alphabet=st.sampled_from(WS + list("AB1,a, ") + ["　", "é"]), max_size=30)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TEXT, min_size=1, max_size=8))
def test_tokens_and_strip_agree_with_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(strip_ws("s").alias("t"), tag_tokens("s").alias("k")).collect()
    for v, r in zip(values, got):
        assert r.t == v.strip()
        assert r.k == [t.strip() for t in v.split(",") if t.strip()]


CELLS = st.one_of(
    st.integers(min_value=-(2**63), max_value=2**63 - 1).map(str),
    st.text(alphabet=st.sampled_from(list("0123456789+-.,_x ") + ["　", "１", "０"]), max_size=8),
    st.integers(min_value=2**63, max_value=2**70).map(str),
)


def _python_quantity(cell):
    t = cell.strip().translate(str.maketrans("０１２３４５６７８９", "0123456789"))
    body = t[1:] if t[:1] in "+-" else t
    if not body or not all(c in "0123456789" for c in body):
        return None
    v = int(t)
    return v if -(2**63) <= v < 2**63 else None


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(CELLS, min_size=1, max_size=8))
def test_quantities_agree_with_python(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r.q for r in df.select(parse_quantity("c").alias("q")).collect()]
    assert got == [_python_quantity(c) for c in cells]


def test_null_tag_list_gives_no_rows(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, " , ,")], "seq long, l string")
    assert df.select(F.posexplode(tag_tokens("l"))).count() == 0
