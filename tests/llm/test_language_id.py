"""Language identification on documents held out of learning."""

from __future__ import annotations

from pyspark.sql import functions as F

from tagflow.llm.language_id import (document_languages, identify_language, labelled_sample,
                                     learn_profile)


def test_held_out_accuracy(spark, sf01):
    found = document_languages(spark, sf01).filter("held_out")
    truth = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    rows = found.join(truth, "doc_id").filter("lang is not null and lang_pred != 'und'")
    right, n = rows.select(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")),
                           F.count("*")).first()
    assert n > 100 and right / n > 0.97


def test_known_words_ngrams_and_texts_without_letters(spark):
    labelled = spark.createDataFrame(
        [(1, "the house and the garden", "en"), (2, "das haus und der garten", "de"),
         (3, None, "en"), (4, "lost", None)], "doc_id long, text string, lang string")
    docs = spark.createDataFrame(
        [(1, "THE and"), (2, "und das"), (3, "gartenhaus"), (4, None), (5, "12 ½ !"), (6, ""),
         (7, "жж"), (8, "the " * 100_000)], "doc_id long, text string")

    def predict(profile):
        rows = docs.select("doc_id", identify_language(docs, profile).alias("f")).collect()
        return {r.doc_id: r.f for r in rows}

    got = predict(learn_profile(labelled_sample(labelled)))
    assert [got[i].lang_pred for i in range(1, 9)] == ["en", "de", "de", "und", "und", "und",
                                                        "de", "en"]
    assert all(0 <= f.score <= 1 for f in got.values())
    assert {f.lang_pred for f in predict(learn_profile(labelled.limit(0))).values()} == {"und"}


def test_every_word_of_the_sample_counts(spark):
    """A language with more than 50,000 words that occur once still knows the last of them."""
    # Words are numbers spelt with letters, made up for the test.
    spelt = F.translate(F.format_string("%05d", "id"), "0123456789", "abcdefghij")
    many = spark.range(60_000).groupBy((F.col("id") % 50).alias("doc_id")).agg(
        F.concat_ws(" ", F.collect_list(F.concat(spelt, F.lit("x")))).alias("text"))
    labelled = many.withColumn("lang", F.lit("a")).unionByName(many.select(
        (F.col("doc_id") + 50).alias("doc_id"),
        F.regexp_replace("text", "x", "y").alias("text"), F.lit("b").alias("lang")))
    profile = learn_profile(labelled_sample(labelled))
    words = ["aaaaax", "fjjjjx", "fjjjjy"]
    assert (profile.find([f" {w} " for w in words]) >= 0).all()
    docs = spark.createDataFrame([(w,) for w in words], "text string")
    got = docs.select(identify_language(docs, profile).alias("f")).select("f.lang_pred").collect()
    assert [r.lang_pred for r in got] == ["a", "a", "b"]


def test_sample_takes_the_lowest_hashes_of_each_language(spark):
    rows = spark.range(9000).select(
        F.col("id").alias("doc_id"), F.lit("text").alias("text"),
        F.when(F.col("id") % 90 == 0, "rare").otherwise("common").alias("lang"))
    rows = rows.unionByName(rows.filter("doc_id < 5"))
    got = {(r.lang, r.doc_id) for r in labelled_sample(rows, 300).collect()}
    hashed = rows.distinct().select("lang", "doc_id", F.xxhash64("doc_id").alias("h")).collect()
    common = sorted((r.h, r.doc_id) for r in hashed if r.lang == "common")
    assert {i for lang, i in got if lang == "rare"} == {r.doc_id for r in hashed if r.lang == "rare"}
    taken = {i for lang, i in got if lang == "common"}
    assert 295 <= len(taken) <= 300 and taken == {i for _, i in common[:len(taken)]}
