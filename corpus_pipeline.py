"""Corpus pipeline: from raw documents to token ids.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as Parquet and
read again as the next stage's docs. The folder holds the other tables, should a stage need one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagflow.llm.byte_bpe import encode_documents
from tagflow.llm.exact_dedup import drop_exact_duplicates
from tagflow.llm.language_id import UNKNOWN, identify_language, labelled_sample, learn_profile
from tagflow.llm.mixing import capped_targets, mix, source_targets, word_count
from tagflow.llm.simhash import drop_near_duplicates
from tagflow.llm.tables import read_table, stored

#: Share of the likelihood below which no language is taken for granted.
MIN_SHARE = 0.5


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of a recognised language; a missing lang is filled with the language found."""
    found = identify_language(docs, learn_profile(labelled_sample(docs)))
    known = docs.withColumn("_found", found).filter(
        (F.col("_found.lang_pred") != UNKNOWN) & (F.col("_found.score") >= MIN_SHARE))
    return known.withColumn("lang", F.coalesce("lang", "_found.lang_pred")).drop("_found")


def drop_equal_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def drop_similar_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the proportions of the source weights; repeated ones are repeated rows."""
    sized = docs.withColumn("_size", word_count()).withColumn("_sources", F.array("source"))
    targets = capped_targets(source_targets(sized, size="_size"))
    taken = mix(sized, targets, sources="_sources", size="_size").filter(F.col("copies") > 0)
    return (taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(*docs.columns))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, checked against the text by decoding them."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = encode_documents(docs, vocabulary, keep=["source", "lang", "text"])
    whole = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "source", "lang", "n_tokens", "token_ids",
                        whole.alias("round_trip"))


STAGES = [
    ("language identification", identify_languages),
    ("exact deduplication", drop_equal_texts),
    ("near-duplicate removal", drop_similar_texts),
    ("source mixing", mix_sources),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of the corpus that all stages leave of the documents table."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
