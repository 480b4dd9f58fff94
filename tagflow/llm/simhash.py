"""SimHash near-duplicates, found by joining a binary trie of the fingerprints with itself.

Fingerprints that differ in at most d bits agree in at least two of d + 2 equal blocks of bits.
So the fingerprints are dealt by the values of every two blocks, and only groups of such
agreeing fingerprints are compared, each as a binary trie: pairs of nodes are walked down
together, the bits in which they differ add up, and a pair over the budget is given up with all
that lies below it. Groups above `CHUNK` fingerprints are cut in chunks, and each pair of chunks
is a group of its own, so no task gets an unbounded one. All pairs within the budget are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf

from tagflow.llm.components import connected_components, smallest_reachable
from tagflow.llm.tables import read_table, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
CHUNK = 4096
BATCH_ROWS = 1 << 18


def text_fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the text's word shingles, as a signed integer.

    Words are split at ASCII white space after lower-casing A-Z; each shingle, repeats included,
    votes with its XXH64 (seed 42), and a bit is set where over half the votes have it. A text
    of fewer words is one shingle; a text without words (or NULL) has fingerprint 0.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    shingles = zip(*(tokens[i:] for i in range(words))) if len(tokens) > words else [tokens]
    votes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(votes), BATCH_ROWS):
        part = votes[start:start + BATCH_ROWS]
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(votes), bitorder="little").view("<i8")[0])


def fingerprint(text: str = "text", words: int = SHINGLE_WORDS) -> Column:
    """Column of text_fingerprint over a text column."""
    @arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py(), words) for t in texts], pa.int64())
    return of(F.col(text))


def trie_self_join(group: np.ndarray, value: np.ndarray, budget: int) -> tuple:
    """Index pairs (i, j) of rows of one group whose values differ in at most budget bits.

    Rows must be sorted by group, then by value (unsigned), without repeats. A trie node is the
    range of sorted rows below it; all groups are walked at once, one bit level at a time.
    """
    edge = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True])
    low, high = edge[:-1], edge[1:]
    pairs = np.stack([low, high, low, high, np.zeros_like(low)])[:, high - low > 1]
    for bit in range(63, -1, -1):
        ones = np.r_[0, np.cumsum((value >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)]
        a0, a1, b0, b1, spent = pairs
        a = a1 - (ones[a1] - ones[a0])
        b = b1 - (ones[b1] - ones[b0])
        twins = a0 == b0
        pairs = np.concatenate([
            np.stack([a0, a, b0, b, spent]), np.stack([a, a1, b, b1, spent]),
            np.stack([a0, a, b, b1, spent + 1]),
            np.stack([a, a1, b0, b, spent + 1])[:, ~twins]], axis=1)
        a0, a1, b0, b1, spent = pairs
        alone = (a0 == b0) & (a1 - a0 < 2)
        pairs = pairs[:, (a1 > a0) & (b1 > b0) & (spent <= budget) & ~alone]
    return pairs[0], pairs[2]


def _block_pairs(budget: int) -> list[int]:
    """Bit masks of every two of budget + 2 blocks, as signed 64-bit integers."""
    cuts = np.linspace(0, 64, budget + 3).astype(int)
    blocks = [sum(1 << bit for bit in range(a, b)) for a, b in zip(cuts, cuts[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Batches joined to pieces of about BATCH_ROWS rows that don't cut a group of sorted keys."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= BATCH_ROWS:
            rows = pd.concat(held, ignore_index=True)
            last = (rows[keys] == rows[keys].iloc[-1]).all(axis=1).to_numpy()
            cut = len(rows) - int(last.sum())
            held = [rows.iloc[cut:]]
            if cut:
                yield rows.iloc[:cut]
    if held:
        yield pd.concat(held, ignore_index=True)


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints lying within max_bits of each other.

    A group of mutually linked fingerprints is returned as a star, not as all its pairs.
    """
    bands = F.explode(F.array(*map(F.lit, _block_pairs(max_bits))))
    dealt = (prints.select("fingerprint", bands.alias("mask"))
             .withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask"))))
    crowds = (dealt.groupBy("mask", "key").agg(F.count("*").alias("n")).filter(F.col("n") > 1)
              .select("mask", "key", F.ceil(F.col("n") / CHUNK).cast("int").alias("chunks")))
    chunk = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int")
    groups = (dealt.join(crowds, ["mask", "key"]).withColumn("chunk", chunk)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
              .select("fingerprint", "mask", "key", F.least("chunk", "other").alias("low"),
                      F.greatest("chunk", "other").alias("high")))
    keys = ["mask", "key", "low", "high"]

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_groups(batches, keys):
            group = rows.groupby(keys, sort=False).ngroup().to_numpy()
            value = rows["fingerprint"].to_numpy().astype("<i8").view("<u8")
            order = np.lexsort([value, group])
            group, value = group[order], value[order]
            a, b = trie_self_join(group, value, max_bits)
            signed = value.view("<i8")
            near = smallest_reachable(len(value), a, b)
            linked = np.flatnonzero(near != np.arange(len(value)))
            yield pd.DataFrame({"a": signed[linked], "b": signed[near[linked]]})

    return (groups.repartition(*keys).sortWithinPartitions(*keys)
            .mapInPandas(join, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns doc_id, fingerprint (BIGINT) and component_id, the smallest doc_id reachable over
    fingerprints that differ in at most max_bits bits. Texts without words have fingerprint 0
    and link like any other. Repeated rows give repeated results.
    """
    rows = stored(docs.select(F.col(id_col).alias("doc_id"),
                              fingerprint(text_col, words).alias("fingerprint")), "fingerprints")
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    near = connected_components(fingerprint_links(prints, max_bits))
    root = F.coalesce("component", "fingerprint")
    placed = (prints.join(near, prints["fingerprint"] == near["node"], "left")
              .select("fingerprint", "first_id", root.alias("root")))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = placed.join(smallest, "root").select("fingerprint", "component_id")
    return rows.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """docs with the document of the smallest id of each near-duplicate group, same columns."""
    groups = near_duplicates(docs, id_col, text_col, words, max_bits)
    extra = stored(groups.filter(F.col("doc_id") != F.col("component_id"))
                   .select(F.col("doc_id").alias("_id")).distinct(), "near-duplicates")
    return docs.join(extra, docs[id_col] == extra["_id"], "left_anti")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint in hexadecimal and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                        .alias("fingerprint"), "component_id")
