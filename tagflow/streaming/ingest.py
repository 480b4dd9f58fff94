"""Streaming ingest of fixed-reader messages into staged reads, with a rejects sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagflow.plans.readers import ingest_reads
from tagflow.streaming.sources import stream_table


def _write_batch(reads_path: str, rejects_path: str):
    """Write one micro-batch's reads and rejects under its batch id.

    Each batch overwrites only its own batch_id partition, so a replayed batch rewrites the same
    rows instead of adding copies: together with the checkpoint this gives exactly-once output.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = ingest_reads(batch)
        for df, path in ((out.reads, reads_path), (out.rejected, rejects_path)):
            (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .parquet(f"{path}/batch_id={batch_id}"))
    return write


def start_reader_ingest(spark: SparkSession, root: str, reads_path: str, rejects_path: str,
                        checkpoint: str, available_now: bool = True, max_files: int | None = None):
    """Decode messages as they arrive; staged reads and rejects go to their own sinks."""
    w = (stream_table(spark, root, "reader_messages", max_files).writeStream
         .foreachBatch(_write_batch(reads_path, rejects_path))
         .option("checkpointLocation", checkpoint))
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")).start()


def read_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows of a per-batch sink, without its batch_id column."""
    return spark.read.schema(schema).parquet(path + "/batch_id=*")


def stream_reader_messages(spark: SparkSession, root: str) -> DataFrame:
    """Staged reads after streaming every message of the table through the ingest."""
    from tagflow.schemas import STAGED_READ
    from tagflow.session import work_dir
    base = work_dir(spark, "stream_reader_messages")
    q = start_reader_ingest(spark, root, f"{base}/reads", f"{base}/rejects", f"{base}/checkpoint")
    q.awaitTermination()
    return read_sink(spark, f"{base}/reads", STAGED_READ)
