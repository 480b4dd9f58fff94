"""Language-model scores by a weighted backoff automaton over words and word pairs.

A state is the last word read. Its arcs are the words seen after it in training text; any other
word takes the failure arc to the empty state, whose arcs are single words. For c(u) the count
of u, c(uv) that of the pair and t(u) = c(u) ** NOVELTY, the number of different words expected
after u,

    p(v | u) = (c(uv) + t(u) * p(v)) / (c(u) + t(u)),   p(v) = (c(v) + 0.5) / (N + 0.5 * (V + 1))

so that the failure arc weighs t(u) / (c(u) + t(u)) and the arcs of each state sum to one. One
pass from left to right carries the state and adds up the logarithms.

The automaton grows with the corpus and is never held in one place. Documents are dealt into
blocks; each block asks for the counts of the arcs that its texts can use, as one sorted array
for each shard of the automaton. A shard adds up the training counts of all blocks and replies
with numbers in the order of the question. Blocks and shards have a size of their own, whatever
the corpus holds; the number of questions is blocks times shards, like the pieces of a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tagflow.llm.tables import crc32_remainder, read_table

NOVELTY = 0.95
BLOCK_BYTES = 8 << 20
END = np.uint64(0x5EED0FE4D0FE4D10)


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and ends of texts in order, and the place after each text's end.

    A-Z are lower-cased and words split at ASCII white space; the hash of a word is even.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words, owner = lists.flatten(), pc.list_parent_indices(lists)
    real = pc.greater(pc.binary_length(words), 0)
    coded = words.filter(real).dictionary_encode()
    owner = np.asarray(owner.filter(real))
    known = np.array([xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()], "<u8")
    stop = np.cumsum(np.bincount(owner, minlength=len(texts)) + 1)
    out = np.full(stop[-1] if len(stop) else 0, END)
    inner = np.ones(len(out), dtype=bool)
    inner[stop - 1] = False
    out[inner] = known[np.asarray(coded.indices)] if len(owner) else 0
    return out & ~np.uint64(1), stop


def _arcs(table: pa.Table) -> tuple:
    """Sorted keys of the words (even) and pairs (odd) in a block, and each token's places."""
    words, stop = word_hashes(table["text"].combine_chunks())
    before = np.r_[END & ~np.uint64(1), words[:-1]]
    before[stop[:-1]] = END & ~np.uint64(1)
    pairs = mixed(before * np.uint64(3) + mixed(words)) | np.uint64(1)
    keys, place = np.unique(np.concatenate([words, pairs]), return_inverse=True)
    n = len(words)
    state = np.r_[0, place[:n - 1]]
    state[np.r_[0, stop[:-1]]] = place[n - 1]  # a text begins in the state after an end
    return keys, place[:n], place[n:], state, stop


def shard_edges(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where the sorted keys of each of the equal ranges of the key space begin and end."""
    cuts = np.array([(i << 64) // shards for i in range(1, shards)], dtype="<u8")
    return np.r_[0, np.searchsorted(keys, cuts), len(keys)]


def packed(counts: np.ndarray) -> tuple[bytes, bytes]:
    """The low halves of 64-bit counts and, only if one of them needs it, the high halves."""
    high = counts >> 32
    return counts.astype("<u4").tobytes(), high.astype("<u4").tobytes() if high.any() else b""


def unpacked(low: bytes, high: bytes) -> np.ndarray:
    """The counts that `packed` was given."""
    counts = np.frombuffer(low, "<u4").astype(np.int64)
    return counts + (np.frombuffer(high, "<u4").astype(np.int64) << 32) if high else counts


def score_documents(docs: DataFrame, training: Column, id_col: str = "doc_id",
                    text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """log10 probability of every text under a model of the texts for which `training` holds.

    Returns doc_id, training, n_tokens (words and one end), n_known (those seen in training),
    train_tokens (N), base_score (single words only) and score. A NULL text is an empty one,
    which has its end alone; without training text all words are equally unlikely. Repeated
    rows are scored, and learned from, each time.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = shards = size // block_bytes + 1
    dealt = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(training, F.lit(False))
                        .alias("training"), F.col(text_col).alias("text"),
                        F.pmod(F.xxhash64(id_col, text_col), F.lit(blocks)).cast("int")
                        .alias("block"))

    def ask(table: pa.Table) -> pa.Table:
        keys, word, pair, _, stop = _arcs(table)
        learn = np.repeat(np.asarray(table["training"]), np.diff(np.r_[0, stop]))
        counts = np.bincount(np.concatenate([word[learn], pair[learn]]), minlength=len(keys))
        counts, edges = counts.astype("<u4"), shard_edges(keys, shards)
        parts = list(zip(edges, edges[1:]))
        return pa.table({"block": pa.array([table["block"][0].as_py()] * shards, pa.int32()),
                         "shard": pa.array(range(shards), pa.int32()),
                         "keys": [keys[a:b].tobytes() for a, b in parts],
                         "counts": [counts[a:b].tobytes() for a, b in parts]})

    def reply(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k.as_buffer() or b"", "<u8") for k in table["keys"]]
        counts = np.concatenate([np.frombuffer(c.as_buffer() or b"", "<u4")
                                 for c in table["counts"]])
        known, place = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(place, counts, len(known))
        words = known & np.uint64(1) == 0
        answers = np.split(total[place].astype(np.int64), np.cumsum([len(k) for k in keys])[:-1])
        low, high = zip(*map(packed, answers))
        n = table.num_rows
        return pa.table({"block": table["block"], "shard": table["shard"],
                         "counts": low, "high": high,
                         "types": pa.array([int((total[words] > 0).sum())] * n, pa.int64()),
                         "tokens": pa.array([int(total[words].sum())] * n, pa.int64())})

    def score(table: pa.Table, replies: pa.Table) -> pa.Table:
        _, word, pair, state, stop = _arcs(table)
        replies = replies.sort_by("shard")
        parts = zip(replies["counts"].to_pylist(), replies["high"].to_pylist())
        count = np.concatenate([unpacked(*part) for part in parts]).astype(float)
        tokens, types = pc.sum(replies["tokens"]).as_py(), pc.sum(replies["types"]).as_py()
        alone = (count[word] + 0.5) / (tokens + 0.5 * (types + 1))
        seen = count[state]
        novel = np.where(seen > 0, seen ** NOVELTY, 1.0)
        chance = (count[pair] + novel * alone) / (seen + novel)
        first = np.r_[0, stop[:-1]]
        return pa.table({
            "doc_id": table["doc_id"], "training": table["training"],
            "n_tokens": pa.array(stop - first, pa.int64()),
            "n_known": pa.array(np.add.reduceat((count[word] > 0).astype(np.int64), first)),
            "train_tokens": pa.array([tokens] * len(stop), pa.int64()),
            "base_score": np.add.reduceat(np.log10(alone), first),
            "score": np.add.reduceat(np.log10(chance), first)})

    asked = dealt.groupBy("block").applyInArrow(
        ask, "block int, shard int, keys binary, counts binary")
    replies = asked.groupBy("shard").applyInArrow(
        reply, "block int, shard int, counts binary, high binary, types long, tokens long")
    id_type = docs.schema[id_col].dataType.simpleString()
    return dealt.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(
        score, f"doc_id {id_type}, training boolean, n_tokens long, n_known long, "
               "train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; a fifth of them is held out of training."""
    held_out = crc32_remainder(F.col("doc_id"), 5) == 1
    scores = score_documents(read_table(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
