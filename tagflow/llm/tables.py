"""Reading the corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tagflow.session import work_dir

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder, `<name>.parquet`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df below spark.checkpoint.dir and read it back.

    The result no longer depends on the tasks that made it, so a lost executor costs a reread,
    and the planner knows its true size.
    """
    path = work_dir(df.sparkSession, name)
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def crc32_remainder(key: Column, parts: int) -> Column:
    """crc32 of the key as text, modulo `parts`: a split that every run repeats."""
    return F.crc32(key.cast("string").cast("binary")) % F.lit(parts)
