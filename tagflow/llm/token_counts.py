"""Token counts kept up to date by signed changes.

Each batch of changes is added up by source, language and tokenizer version before it is stored,
and totals are the sums over all batches. A batch becomes one file, which appears as a whole or
not at all. Committing a batch again adds a second file under the same batch name; readers use
one file per name, so retries change nothing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagflow.llm.byte_bpe import encode_documents
from tagflow.llm.tables import read_table
from tagflow.session import work_dir

KEYS = ["source", "lang", "tokenizer"]
SCHEMA = ("source string, lang string, tokenizer string, documents long, tokens long, "
          "batch string, attempt string")


def commit_changes(changes: DataFrame, store: str, batch: str) -> None:
    """Add one batch of changes to the store.

    changes holds source, lang, tokenizer, change ('insert', 'delete' or 'revise'), tokens and
    old_tokens. An insert adds its tokens, a delete takes them away, and a revision replaces
    old_tokens by tokens. NULL counts are 0; NULL keys are keys of their own; rows with another
    change count for nothing. Repeated rows count each time: they are changes, not states.
    """
    change, tokens = F.col("change"), F.coalesce("tokens", F.lit(0))
    sign = F.when(change == "insert", 1).when(change == "delete", -1).otherwise(0)
    delta = F.when(change == "revise", tokens - F.coalesce("old_tokens", F.lit(0))).otherwise(
        sign * tokens)
    (changes.groupBy(*KEYS).agg(F.sum(sign).cast("long").alias("documents"),
                                F.sum(delta).cast("long").alias("tokens"))
     .withColumn("batch", F.lit(batch)).withColumn("attempt", F.lit(uuid.uuid4().hex))
     .coalesce(1).write.mode("append").parquet(store))


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer version over all batches.

    Keys whose documents are all gone are left out.
    """
    rows = spark.read.schema(SCHEMA).parquet(store)
    chosen = rows.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return (rows.join(chosen, ["batch", "attempt"]).groupBy(*KEYS)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .filter((F.col("documents") != 0) | (F.col("tokens") != 0)))


def document_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of the documents table by source and language.

    All documents come in with an estimate of four characters a token. A second batch revises it
    to the count of the byte-level BPE in the folder TOKENIZER_DIR and deletes documents that
    have no text.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    store = work_dir(spark, "token-counts")
    estimate = F.coalesce(F.floor(F.length("text") / 4), F.lit(0))
    docs = (read_table(spark, folder, "documents")
            .select("doc_id", "source", "lang", "text", F.lit("byte_bpe_50k").alias("tokenizer"),
                    estimate.alias("estimate")))
    commit_changes(docs.select(*KEYS, F.lit("insert").alias("change"),
                               F.col("estimate").alias("tokens"),
                               F.lit(0).alias("old_tokens")), store, "estimates")
    counted = encode_documents(docs, vocabulary, keep=[*KEYS, "estimate",
                                                       F.isnull("text").alias("gone")])
    commit_changes(counted.select(
        *KEYS, F.when(F.col("gone"), "delete").otherwise("revise").alias("change"),
        F.when(F.col("gone"), F.col("estimate")).otherwise(F.col("n_tokens")).alias("tokens"),
        F.col("estimate").alias("old_tokens")), store, "counts")
    return token_totals(spark, store)
