"""The writing skip expiry keeps the rows of the retention period, and a second run all of them."""

from __future__ import annotations

import datetime as dt

from tagflow.plans.audit import run_skip_expiry
from tagflow.schemas import TABLES


def test_skip_expiry_writes_what_is_kept(spark, tmp_path):
    source, once, twice = (str(tmp_path / n) for n in ("source", "once", "twice"))
    logged = [dt.datetime(2026, 7, d) for d in (1, 2, 3)]
    fields = TABLES["skipped_tags"].fieldNames()
    spark.createDataFrame([tuple(at if f == "logged_at" else None for f in fields)
                           for at in logged], TABLES["skipped_tags"]).write.parquet(
        f"{source}/skipped_tags.parquet")
    run_skip_expiry(spark, source, once, "2026-08-01 00:00:00")
    run_skip_expiry(spark, once, twice, "2026-08-01 00:00:00")
    for folder in (once, twice):
        kept = spark.read.parquet(f"{folder}/skipped_tags.parquet").collect()
        assert sorted(r.logged_at for r in kept) == logged[1:]
