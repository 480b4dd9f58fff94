"""Refresh runs repeated until no stage finds work.

Every run is the five-stage refresh with the same run time, written to its own folder; the next run
reads those tables, so a failed drain can start again from any of them. One run applies the whole
backlog, and the run after it confirms that nothing is left. Invalid rows, empty lists and sessions
without a tour stay pending by rule and are no work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagflow.plans.common import DEFAULT_RUN_TS
from tagflow.plans.refresh import refresh_state, write_run
from tagflow.session import work_dir
from tagflow.sources.tables import table_path


def drain_backlog(spark: SparkSession, source_root: str, target_root: str, run_ts=DEFAULT_RUN_TS
                  ) -> dict[str, DataFrame]:
    """The tables once no stage finds work, with every run in the refresh history.

    The source tables are only read. Growing tables are read as the source table plus the
    folders of rows the runs appended.
    """
    t, run, work = refresh_state(spark, source_root), 0, True
    while work:
        folder = f"{target_root.rstrip('/')}/run{run:06d}"
        counts = write_run(spark, t, lambda name: table_path(folder, name), run_ts)
        work, run = any(updated for _, updated in counts.values()), run + 1
    return t


def drain_backlog_capped(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Tag inventory after the whole pending backlog has been applied.

    The runs' tables are written under a fresh folder in spark.checkpoint.dir."""
    return drain_backlog(spark, root, work_dir(spark, "drain_backlog"), run_ts)["tag_inventory"]
