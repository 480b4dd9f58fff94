"""Language identification by word frequencies that back off to character n-grams.

A word known from labelled text counts with its log frequency in each language. An unknown word
counts with the mean log frequency of its longest known character n-grams: four characters,
else three, two, one. The language with the highest sum wins.

The profile is learned from at most `per_language` labelled documents of each language, those
with the smallest hash of their id. It holds every word and n-gram of that sample by its 64-bit
hash, in a few dozen bytes each, and is sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.functions import arrow_udf
from xxhash import xxh64_intdigest

from tagflow.llm.tables import crc32_remainder, read_table, stored

PER_LANGUAGE = 2000
LONGEST = 4
UNKNOWN = "und"
LETTERS = regex.compile(r"\p{L}+")
#: Seed of Spark's xxhash64, with which the profile's entries are hashed.
SEED = 42


def labelled_sample(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> DataFrame:
    """Up to per_language documents (doc_id, text, lang) of each language, lowest hash first.

    Of a language with many documents only those below a hash that about twice as many stay
    under are ranked, so no task sees all ids of a language.
    """
    ids = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = stored(ids.groupBy("lang").agg(F.count("*").alias("_n")), "language-sizes")
    place = F.xxhash64("doc_id")
    share = place / F.lit(float(1 << 64)) + 0.5
    low = (ids.select("doc_id", "lang").join(sizes, "lang")
           .filter(share * F.col("_n") <= 2.0 * per_language + 100))
    order = Window.partitionBy("lang").orderBy(place, "doc_id")
    chosen = (low.withColumn("_place", F.row_number().over(order))
              .filter(F.col("_place") <= per_language).select(F.col("doc_id").alias("_id")))
    return ids.join(stored(chosen.distinct(), "language-sample"),
                    F.col("doc_id") == F.col("_id"), "left_semi")


@dataclass
class Profile:
    """Log frequencies of words and n-grams: a row of `scores` per key, a column per language."""

    languages: list[str]
    keys: np.ndarray
    scores: np.ndarray

    def find(self, entries: list[str]) -> np.ndarray:
        """Row of each entry, -1 for those that the profile doesn't have."""
        keys = np.array([xxh64_intdigest(e.encode(), SEED) for e in entries], np.uint64)
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, -1)


def learn_profile(sample: DataFrame) -> Profile:
    """Log frequencies of the sample's words and n-grams in each language.

    Words stand between spaces. N-grams are taken from these and thus start or end with a space
    there; one with spaces at both ends would be the word itself and is left out.
    """
    words = (sample.select("lang", F.explode(F.expr(
        r"regexp_extract_all(lower(text), '\\p{L}+', 0)")).alias("word"))
        .groupBy("lang", "word").agg(F.count("*").alias("n"))
        .select("lang", F.concat(F.lit(" "), "word", F.lit(" ")).alias("entry"), "n"))
    words = stored(words, "language-words")

    def grams_of(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.length("entry") - size + 1)
        return F.when(F.length("entry") >= size, F.transform(
            starts, lambda i: F.substring("entry", i, F.lit(size)))).otherwise(
            F.array().cast("array<string>"))

    grams = (words.select("lang", "n", F.explode(F.flatten(F.array(
        *map(grams_of, range(1, LONGEST + 1))))).alias("entry"))
        .filter(~(F.startswith("entry", F.lit(" ")) & F.endswith("entry", F.lit(" "))))
        .groupBy("lang", "entry").agg(F.sum("n").alias("n"))
        .withColumn("kind", F.length("entry")))
    found = (words.withColumn("kind", F.lit(0)).unionByName(grams)
             .select("lang", "kind", F.xxhash64("entry").alias("key"), "n").toArrow())
    languages = sorted(found["lang"].unique().to_pylist())
    lang = np.zeros(len(found), np.int64)
    for at, name in enumerate(languages):
        lang[pc.equal(found["lang"], name).to_numpy()] = at
    keys, rows = np.unique(found["key"].to_numpy().view(np.uint64), return_inverse=True)
    counts = np.zeros((len(keys), len(languages)))
    np.add.at(counts, (rows, lang), found["n"].to_numpy())
    kinds = np.zeros(len(keys), np.int64)
    kinds[rows] = found["kind"].to_numpy()
    total = np.zeros((LONGEST + 1, len(languages)))
    np.add.at(total, kinds, counts)
    return Profile(languages, keys, np.log((counts + 0.5) / (total[kinds] + 1)).astype(np.float32))


class Scorer:
    """Scores texts with a profile and remembers the words met so far."""

    remembered = 50_000

    def __init__(self, profile: Profile):
        self.profile = profile
        self.rows: dict[str, int] = {}
        self.table = np.zeros((0, len(profile.languages)), np.float32)

    def words(self, words: list[str]) -> np.ndarray:
        """Scores of the words, unknown ones by their longest known n-grams."""
        padded = [f" {w} " for w in words]
        at = self.profile.find(padded)
        scores = np.zeros((len(words), len(self.profile.languages)), np.float32)
        scores[at >= 0] = self.profile.scores[at[at >= 0]]
        unknown = np.flatnonzero(at < 0)
        for size in range(LONGEST, 0, -1):
            grams = [(w, padded[w][i:i + size]) for w in unknown
                     for i in range(len(padded[w]) - size + 1)]
            if not grams:
                continue
            owner = np.array([w for w, _ in grams])
            at = self.profile.find([gram for _, gram in grams])
            owner, at = owner[at >= 0], at[at >= 0]
            np.add.at(scores, owner, self.profile.scores[at])
            found, n = np.unique(owner, return_counts=True)
            scores[found] /= n[:, None]
            unknown = np.setdiff1d(unknown, found)
        return scores

    def text(self, text: str | None) -> tuple[str, float]:
        """Most likely language and its share of the likelihood."""
        words = LETTERS.findall((text or "").lower())
        if not words or not self.profile.languages:
            return UNKNOWN, 0.0
        new = [w for w in set(words) if w not in self.rows]
        if len(self.rows) + len(new) > len(self.table):
            self.rows, new = {}, list(set(words))
            self.table = np.zeros((max(len(new), self.remembered), len(self.profile.languages)),
                                  np.float32)
        if new:
            self.table[len(self.rows):len(self.rows) + len(new)] = self.words(new)
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
        total = self.table[[self.rows[w] for w in words]].sum(axis=0, dtype=np.float64)
        share = np.exp(total - total.max())
        best = int(np.argmax(share))
        return self.profile.languages[best], float(share[best] / share.sum())


def identify_language(docs: DataFrame, profile: Profile,
                      text_col: str = "text") -> Column:
    """Column struct<lang_pred, score> for docs[text_col] from the text alone.

    lang_pred is a language of the profile, or 'und' with score 0 where the text is NULL or has
    no letter or the profile is empty. Equal likelihoods go to the language first in order.
    """
    sent = docs.sparkSession.sparkContext.broadcast(profile)

    @arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(sent.value)  # what it remembers goes when the task ends
        for texts in batches:
            found = [scorer.text(t.as_py()) for t in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([lang for lang, _ in found], pa.string()),
                 pa.array([score for _, score in found], pa.float64())], ["lang_pred", "score"])

    # A filter on the result would otherwise be pushed below it and predict a second time.
    return predict.asNondeterministic()(F.col(text_col))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out of learning."""
    docs = read_table(spark, folder, "documents")
    held_out = crc32_remainder(F.col("doc_id"), 5) == 0
    profile = learn_profile(labelled_sample(docs.filter(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"),
                       identify_language(docs, profile).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")
