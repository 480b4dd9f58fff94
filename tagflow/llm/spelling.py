"""Spelling variants: words that differ by one letter, and the common form of each.

Words are compared through a bit-sliced index: for every position and letter one bitset tells
which words have that letter there. A word is read letter by letter while four bitsets follow all
other words at once: those equal so far, and those that so far have one letter replaced, one more
or one less. The last two look up the next and the previous position. Bits stand in the order of
preference, so that the lowest one of a result is the best form.

The vocabulary is never held in one place. Words one letter apart share the first or the last
half of their letters; they are dealt into buckets by both halves, for each pair of neighbouring
lengths. A pair that shares its first half counts there alone. A bucket with too many words is cut
into blocks that are compared pairwise.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from tagflow.llm.tables import stored

MIN_CHARS = 5
MIN_COUNT = 3
BLOCK = 2048
LETTERS = r"[a-zÀ-ÿ]+"


def letter_runs(text: str) -> Column:
    """Runs of Latin letters in a text column, in order; only A-Z are lower-cased."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(LETTERS), F.lit(0))


def _bits(of: np.ndarray) -> np.ndarray:
    """Rows of booleans packed into 64-bit numbers, the first one in the lowest bit."""
    width = -of.shape[1] % 64
    return np.packbits(np.pad(of, ((0, 0), (0, width))), axis=1, bitorder="little").view("<u8")


def one_letter_apart(words: list[str], short: int, shares_start: bool) -> np.ndarray:
    """For each word the set of words one letter away, as a row of bits in the given order.

    The words are distinct and have `short` letters or one more; two of the longer ones are never
    near. Only pairs that share their first (short - 1) // 2 letters count, or only the others.
    """
    codes = np.zeros((len(words), short + 2), dtype=np.uint32)
    for row, word in zip(codes, words):
        row[:len(word)] = np.frombuffer(word.encode("utf-32-le"), "<u4")
    letters, codes = np.unique(codes, return_inverse=True)
    codes = codes.reshape(len(words), short + 2)

    def index(position: int) -> np.ndarray:
        return _bits(codes[:, position] == np.arange(len(letters))[:, None])

    before, here, after = None, index(0), index(1)
    equal = np.broadcast_to(_bits(np.ones((1, len(words)), bool)), (len(words), here.shape[1]))
    replaced = more = less = start = np.zeros_like(equal)
    for i in range(short + 1):
        if i == (short - 1) // 2:
            start = equal
        letter = codes[:, i]
        same = here[letter]
        more = (more | equal) & after[letter]
        less = equal if before is None else (less & before[letter]) | equal
        replaced = (replaced & same) | (equal & ~same)
        equal = equal & same
        before, here, after = here, after, index(min(i + 2, short + 1))
    near = (replaced | more | less) & ~equal & (start if shares_start else ~start)
    longer = codes[:, short] != codes[:, short + 1]
    near[longer] &= _bits(~longer[None])
    return near


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Number of near words and best form of each word in a pair of blocks."""
    rows = rows.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    words, n = rows["word"].to_numpy(), rows["n"].to_numpy()
    near = one_letter_apart(words.tolist(), int(rows["short"][0]), bool(rows["start"][0]))
    if rows["low"][0] != rows["high"][0]:
        low = (rows["block"] == rows["low"]).to_numpy()
        near &= np.where(low[:, None], _bits(~low[None]), _bits(low[None]))
    count = np.bitwise_count(near).sum(axis=1, dtype=np.int64)
    at = np.flatnonzero(count)
    first = (near[at] != 0).argmax(axis=1)
    lowest = near[at, first]
    best = first * 64 + np.bitwise_count((lowest & -lowest) - np.uint64(1))
    return pd.DataFrame({"word": words[at], "n_near": count[at], "form": words[best],
                         "form_n": n[best]})


def near_words(vocabulary: DataFrame, block: int = BLOCK) -> DataFrame:
    """Number of words one letter away from each word, and the most frequent of them.

    Takes distinct words with their count, (word, n), and returns (word, n_near, form, form_n) for
    words that have any; of equally frequent forms it names the smallest in code-point order.
    """
    length, half = F.length("word"), F.floor((F.col("short") - 1) / 2).cast("int")
    group = ["short", "start"]
    placed = (vocabulary
              .select("word", "n", F.explode(F.array(length, length - 1)).alias("short"))
              .withColumn("start", F.explode(F.array(F.lit(True), F.lit(False))))
              .withColumn("part", F.when(F.col("start"), F.left("word", half))
                          .otherwise(F.right("word", half))))
    sizes = placed.groupBy(*group).agg(F.ceil(F.count("*") / block).alias("buckets"))
    placed = (placed.join(sizes, group)
              .withColumn("bucket", F.pmod(F.xxhash64("part"), "buckets")).drop("part", "buckets"))
    group.append("bucket")
    sizes = (placed.groupBy(*group)
             .agg(F.ceil(F.count("*") / (2 * block)).cast("int").alias("blocks")))
    paired = (placed.join(sizes, group)
              .withColumn("block", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("low", F.least("block", "other"))
              .withColumn("high", F.greatest("block", "other")))
    found = paired.groupBy(*group, "low", "high").applyInPandas(
        _compare, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", "best.form", (-F.col("best.n")).alias("form_n")))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow forms (word, form) to the last one; returns (word, root). Forms may not go round.

    Every round doubles the steps that each row has taken, so few are needed.
    """
    ends = forms.select("word", F.col("form").alias("root"))
    while True:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(ends.join(further, "root", "left"), "last-forms")
        ends = step.select("word", F.coalesce("next", "root").alias("root"))
        if step.filter(F.col("next").isNotNull()).isEmpty():
            return ends


def spelling_variants(docs: DataFrame, words: Column | None = None, min_chars: int = MIN_CHARS,
                      min_count: int = MIN_COUNT) -> DataFrame:
    """Words of a corpus with their common spelling.

    `words` gives the words of a row as an array; without it they are the runs of letters in the
    column text. A word counts from min_chars code points and min_count occurrences on, repeated
    rows included; NULL texts have none. Its form is the most frequent word that one inserted,
    deleted or replaced code point makes of it, the smallest of equals, if that is at least twice as
    frequent. Returns word, form (or NULL), root (the last form reached from form to form, or the
    word itself), n, n_near (words one code point away) and form_n.
    """
    every = docs.select(F.explode(letter_runs("text") if words is None else words).alias("word"))
    vocabulary = stored(every.filter(F.length("word") >= max(min_chars, 1)).groupBy("word")
                        .agg(F.count("*").alias("n")).filter(F.col("n") >= min_count), "words")
    common = F.col("form_n") >= 2 * F.col("n")
    found = stored(vocabulary.join(near_words(vocabulary), "word", "left")
                   .select("word", F.when(common, F.col("form")).alias("form"), "n",
                           F.coalesce("n_near", F.lit(0)).alias("n_near"),
                           F.when(common, F.col("form_n")).alias("form_n")), "near-words")
    roots = last_forms(found.filter(F.col("form").isNotNull()))
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near",
                    "form_n"))
