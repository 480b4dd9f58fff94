"""Sheets and snapshots: exact cells, columns by header, and targets that the plan reads."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from tagflow.sources.tables import export_sheet, scan_sheet, write_snapshot


def test_sheet_keeps_every_cell(spark, tmp_path):
    rows = [(" a ", 'say "x", y', "line\nbreak\\"), ("", None, "０\t"), ("", None, "０\t")]
    frame = spark.createDataFrame(rows, "one string, two string, three string")
    export_sheet(frame, str(tmp_path / "sheet"))
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("three", "one", "two")])
    got = scan_sheet(spark, str(tmp_path / "sheet"), schema)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        ((c, a, b or "") for a, b, c in rows), key=str)
    with pytest.raises(ValueError, match="four"):
        scan_sheet(spark, str(tmp_path / "sheet"), schema.add("four", T.StringType()))


def test_snapshot_refuses_only_its_own_source(spark, tmp_path):
    log, tag = str(tmp_path / "tag_log"), str(tmp_path / "tag")
    spark.range(3).write.parquet(log)
    write_snapshot(spark.read.parquet(log), tag)
    assert spark.read.parquet(tag).count() == 3
    with pytest.raises(ValueError):
        write_snapshot(spark.read.parquet(log), log)
