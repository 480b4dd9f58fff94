"""Defaults shared by the jobs."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tagflow.sources import read_table
from tagflow.sources.tables import read_parts, stored_parts

# Run time used when a job is called without one: the first instant after the covered period.
DEFAULT_RUN_TS = "2026-07-05 00:00:00"


@dataclass
class Tables:
    """Lazy access to the tables of one folder."""

    spark: SparkSession
    root: str
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if name in ("applied_rows", "read_log", "refresh_summaries"):  # made by the first run that writes them
            return read_parts(self.spark, name, stored_parts(self.spark, self.root, name))
        return read_table(self.spark, self.root, name)
