"""Reading and writing the inventory tables.

A table lives at ``{root}/{name}.parquet`` (a file or a folder of part files). Reads use the
declared schema, so a column projection or filter reaches the Parquet scan. Writes are whole
distributed writes; a snapshot is never written over a path its own plan still reads.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tagflow.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, path: str, schema: T.StructType,
               columns: list[str] | None = None) -> DataFrame:
    """Read a Parquet table with a declared schema, optionally projected."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*columns) if columns else df


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one of the known tables from a folder of tables."""
    return scan_table(spark, table_path(root, name), TABLES[name], columns)


def stored(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written to path. Any other trouble in reading is raised."""
    try:
        return bool(spark.read.parquet(path).schema)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def stored_parts(spark: SparkSession, root: str, name: str) -> list[str]:
    """The folder that holds a table, as a list; empty before the table is first written."""
    path = table_path(root, name)
    return [path] if stored(spark, path) else []


def read_parts(spark: SparkSession, name: str, paths: list[str]) -> DataFrame:
    """One table stored as several folders (the base and the rows appended since), one scan."""
    if not paths:
        return spark.createDataFrame([], TABLES[name])
    return spark.read.schema(TABLES[name]).parquet(*paths).select(*TABLES[name].fieldNames())


#: Cells are quoted as in RFC 4180: a quote inside a cell is doubled, a backslash is itself.
SHEET_OPTIONS = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
                 "ignoreTrailingWhiteSpace": False}


def scan_sheet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a sheet export: the first row is the header and every cell is text.

    Cells may hold line breaks. A sheet has no NULL: every blank cell is ''. With a schema, its
    columns are found by their exact header names and a missing one is an error.
    """
    sheet = (spark.read.options(**SHEET_OPTIONS).option("multiLine", True)
             .option("inferSchema", False).csv(path))
    sheet = sheet.fillna("")
    if schema is None:
        return sheet
    missing = [c for c in schema.fieldNames() if c not in sheet.columns]
    if missing:
        raise ValueError(f"columns missing from the sheet {path}: {', '.join(missing)}")
    return sheet.select(*[F.col(f"`{f.name}`").cast(f.dataType) for f in schema.fields])


def _plain_path(path: str) -> str:
    return re.sub(r"^file:/+", "/", path).rstrip("/")


def _reads_path(df: DataFrame, path: str) -> bool:
    target = _plain_path(path)
    return any(f == target or f.startswith(target + "/") for f in map(_plain_path, df.inputFiles()))


def append_log(df: DataFrame, path: str, run: str) -> None:
    """Append the rows of a run to a log, which is a folder with one partition for each run.

    `run` is the time of the run as text. A run that is repeated, after a crash say, replaces its
    own rows. The rows may not be read from that partition; see other_runs.
    """
    df.write.mode("overwrite").parquet(f"{path}/{_run_partition(run)}")


def other_runs(spark: SparkSession, path: str, schema: T.StructType, run: str) -> DataFrame:
    """Rows that a log has from other runs than this one."""
    if not stored(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema.toDDL()}, run string").parquet(path)
    return rows.filter(F.col("run") != _run_partition(run)[4:]).select(*schema.fieldNames())


def _run_partition(run: str) -> str:
    return "run=" + re.sub(r"\W", "-", run)


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a table with its next state. Refuses a path that the plan itself reads."""
    if _reads_path(df, path):
        raise ValueError(f"snapshot target {path} is read by the plan that produces it")
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def sheet_text(df: DataFrame) -> DataFrame:
    """Render timestamps and dates as ISO text, the way a sheet stores them."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.date_format(F.col(f.name), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.date_format(F.col(f.name), "yyyy-MM-dd").alias(f.name))
        else:
            cols.append(F.col(f.name).cast("string").alias(f.name))
    return df.select(*cols)


def export_sheet(df: DataFrame, path: str) -> None:
    """Overwrite a sheet export (CSV with a header row, written even when there are no rows)."""
    sheet_text(df).write.mode("overwrite").options(**SHEET_OPTIONS).csv(path)
