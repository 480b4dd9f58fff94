"""Removal of text that repeats across documents, by prefix-free parsing.

A 50-byte string that starts in a document with a smaller id makes all its bytes removable. To
find such strings without a row for each byte, a rolling hash over 16 bytes parses the texts:
the place with the smallest hash inside a string is its trigger, so equal strings have equal
triggers wherever they occur. The strings that follow one another with the same trigger form a
phrase.

Documents lie in blocks, which keep their texts throughout; only short messages travel.

0. A document whose whole text occurs before is removable as it is, and takes no further part.
1. Each block asks, with sorted arrays of shortened triggers, which of them occur in more than one
   document. Phrases with other triggers can't repeat and go nowhere.
2. The other phrases meet by trigger, sorted. Equal phrases repeat whole, except in their first
   document: these first phrases are the dictionary.
3. Strings may also be shared by phrases that differ. The suffixes of the dictionary's phrases,
   cut after 50 bytes, are sorted; neighbours in this order that are equal belong together, and
   all but those of the smallest document are removable. Where a trigger has very many phrases,
   each block compares the strings of its own, and only the first of equal strings travels, as a
   phrase that meets its equals alone: a string comes once from a block, however common it is.
4. The removable ranges return to the blocks, which cut them out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from tagflow.llm.lm_scoring import BLOCK_BYTES, mixed
from tagflow.llm.tables import read_table, stored

LENGTH = 50
TRIGGER = 16
PART_PHRASES = 1 << 14
BATCH_BYTES = 4 << 20
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_RANGES = "block int, row int, start int, stop int"
_CANDIDATES = pa.schema([
    ("trigger", pa.int64()), ("single", pa.bool_()), ("phrase", pa.binary()),
    ("doc_id", pa.int64()), ("block", pa.int32()), ("row", pa.int32()), ("start", pa.int32()),
    ("stop", pa.int32())])


def _running_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each `width` neighbouring values."""
    step = 1
    while step * 2 <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def phrases(text: bytes | np.ndarray, document: np.ndarray) -> tuple[np.ndarray, ...]:
    """(trigger, start, length) of the phrases in joined texts; document[i] owns byte i.

    A phrase covers the strings of LENGTH bytes that follow one another in one document and have
    the same trigger, so its length is their number plus LENGTH - 1.
    """
    raw = np.frombuffer(text, np.uint8)
    if len(raw) < LENGTH:
        return (np.zeros(0, "<u8"),) + (np.zeros(0, np.int64),) * 2
    value, factor, width = raw.astype("<u8") + np.uint64(1), _SPREAD, 1
    with np.errstate(over="ignore"):
        while width < TRIGGER:
            value = value[:-width] * factor + value[width:]
            factor, width = factor * factor, width * 2
    trigger = _running_min(mixed(value), LENGTH - TRIGGER + 1)
    whole = document[:len(trigger)] == document[LENGTH - 1:]
    new = np.r_[True, (trigger[1:] != trigger[:-1]) | (document[1:len(trigger)]
                                                       != document[:len(trigger) - 1])]
    start = np.flatnonzero(whole & (new | np.r_[True, ~whole[:-1]]))
    stop = np.flatnonzero(whole & np.r_[new[1:] | ~whole[1:], True]) + LENGTH
    return trigger[start], start, stop - start


def _joined(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts, the text that each byte belongs to, and where each text starts."""
    texts = pc.fill_null(texts.combine_chunks(), "").cast(pa.large_binary())
    size = np.asarray(pc.binary_length(texts)).astype(np.int64)
    raw = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
    return raw, np.repeat(np.arange(len(size), dtype=np.int32), size), np.r_[0, np.cumsum(size)]


def _log2(counts: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(counts)).astype(np.uint8)


class _Block:
    """Texts of a block in an order of their own, and the phrases of those not settled yet.

    `code` holds the distinct triggers, shortened to the shard's number and 32 bits, and `place`
    the code of each phrase. Two triggers may share a code; their phrases are then compared in
    vain, with no effect on the result.
    """

    def __init__(self, texts: pa.Table, copies: np.ndarray, shard_bits: int):
        self.texts = texts.sort_by("key")
        self.raw, owner, self.first = _joined(self.texts["text"])
        self.copied = np.isin(np.asarray(self.texts["key"]), copies)
        known = np.asarray(pc.is_valid(self.texts["doc_id"]))
        trigger, start, size = phrases(self.raw, owner)
        open_ = (known & ~self.copied)[owner[start]]
        self.trigger, self.start, self.size = trigger[open_], start[open_], size[open_]
        self.row = owner[self.start]
        self.code, self.place = np.unique(self.trigger >> np.uint64(32 - shard_bits),
                                          return_inverse=True)


def _copied(messages: pa.Table) -> np.ndarray:
    """Keys of the copied texts among a block's messages."""
    keys = messages.filter(pc.equal(messages["shard"], -1))["data"].to_pylist()
    return np.frombuffer(b"".join(keys), ">i8")


def repeat_candidates(dealt: DataFrame, copies: DataFrame, shard_bits: int) -> DataFrame:
    """Phrases whose trigger occurs in several documents, or their single strings if it is frequent.

    Ranges that a block can settle by itself are rows without a phrase: copied texts, and
    phrases or single strings that a smaller document of the block has as well.
    """
    shards = 1 << shard_bits

    def ask(texts: pa.Table, messages: pa.Table) -> pa.Table:
        block = _Block(texts, _copied(messages), shard_bits)
        order = np.argsort(block.place, kind="stable")
        count = np.bincount(block.place, minlength=len(block.code))
        stop = np.cumsum(count)
        several = block.row[order[stop - count]] != block.row[order[stop - 1]]
        notes = 2 * _log2(count) + several.astype(np.uint8)
        edges = np.searchsorted(block.code >> np.uint64(32), np.arange(shards + 1, dtype="<u8"))
        keys = block.code.astype("<u4")
        parts = [(i, a, b) for i, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
        return pa.table({"block": pa.array([texts["block"][0].as_py()] * len(parts), pa.int32()),
                         "shard": pa.array([i for i, _, _ in parts], pa.int32()),
                         "keys": pa.array([keys[a:b].tobytes() for _, a, b in parts], pa.binary()),
                         "notes": pa.array([notes[a:b].tobytes() for _, a, b in parts],
                                           pa.binary())})

    def reply(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, "<u4") for k in table["keys"].to_pylist()]
        notes = np.frombuffer(b"".join(table["notes"].to_pylist()), np.uint8)
        _, place = np.unique(np.concatenate(keys), return_inverse=True)
        shared = (np.bincount(place) > 1) | (np.bincount(place, notes & 1) > 0)
        frequent = np.bincount(place, np.ldexp(1.0, notes >> 1)) > PART_PHRASES
        answer = np.where(shared, 1 + frequent, 0).astype(np.uint8)[place]
        mine = np.split(answer, np.cumsum([len(k) for k in keys])[:-1])
        return pa.table({"block": table["block"], "shard": table["shard"],
                         "data": pa.array([m.tobytes() for m in mine], pa.binary())})

    def choose(texts: pa.Table, messages: pa.Table) -> pa.Table:
        block = _Block(texts, _copied(messages), shard_bits)
        answers = messages.filter(pc.greater_equal(messages["shard"], 0)).sort_by("shard")
        level = np.frombuffer(b"".join(answers["data"].to_pylist()), np.uint8)[block.place]
        chosen = np.flatnonzero(level)
        text, begin, size = block.raw.tobytes(), block.start[chosen], block.size[chosen]
        row = block.row[chosen]
        found = pd.DataFrame({
            "doc_id": np.asarray(block.texts["doc_id"].fill_null(0))[row], "row": row,
            "start": begin - block.first[row], "stop": begin - block.first[row] + size,
            "trigger": block.trigger[chosen].view("<i8"), "single": level[chosen] > 1,
            "phrase": [text[a:a + n] for a, n in zip(begin.tolist(), size.tolist())]})
        repeat = found["doc_id"] > found.groupby("phrase")["doc_id"].transform("min")
        copied = np.flatnonzero(block.copied)
        settled = pd.concat([_merged(found[repeat]), pd.DataFrame({
            "row": copied, "start": 0, "stop": np.diff(block.first)[copied]})])
        found = found[~repeat].assign(block=texts["block"][0].as_py())
        rows = pd.concat([found[~found["single"]], settled.assign(
            doc_id=0, trigger=settled["row"], single=False, phrase=None,
            block=texts["block"][0].as_py())])
        return pa.concat_tables([
            pa.Table.from_pandas(rows, _CANDIDATES, preserve_index=False),
            *single_strings(found[found["single"]])])

    asked = dealt.groupBy("block").cogroup(copies.groupBy("block")).applyInArrow(
        ask, "block int, shard int, keys binary, notes binary")
    replies = asked.groupBy("shard").applyInArrow(reply, "block int, shard int, data binary")
    return dealt.groupBy("block").cogroup(replies.unionByName(copies).groupBy("block")).applyInArrow(
        choose, f"trigger long, single boolean, phrase binary, doc_id long, {_RANGES}")


def _merged(ranges: pd.DataFrame) -> pd.DataFrame:
    """Ranges (row, start, stop) in ascending order, those that touch joined."""
    row, start, stop = (ranges[c].to_numpy() for c in ("row", "start", "stop"))
    new = np.r_[True, (row[1:] != row[:-1]) | (start[1:] > stop[:-1])][:len(row)]
    return pd.DataFrame({"row": row[new], "start": start[new],
                         "stop": stop[np.r_[new[1:], True][:len(row)]]})


def _strings(rows: pd.DataFrame) -> tuple[np.ndarray, ...]:
    """All strings of the phrases in order: bytes, phrase, place in it, group of equals, covered.

    A string is covered if it also starts in a phrase of a smaller document.
    """
    size = rows["phrase"].str.len().to_numpy()
    raw = np.frombuffer(b"".join(rows["phrase"]), np.uint8)
    strings = np.lib.stride_tricks.sliding_window_view(raw, LENGTH)
    count = size - LENGTH + 1
    phrase = np.repeat(np.arange(len(rows)), count)
    offset = np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count)
    at = (np.cumsum(size) - size)[phrase] + offset
    suffix = np.ascontiguousarray(strings[at]).view(f"V{LENGTH}").ravel()
    _, group = np.unique(suffix, return_inverse=True)
    doc = rows["doc_id"].to_numpy()[phrase]
    smallest = np.full(group.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(smallest, group, doc)
    return suffix, phrase, offset, group, smallest[group] < doc


def _covered(rows: pd.DataFrame, phrase: np.ndarray, offset: np.ndarray,
             covered: np.ndarray) -> pd.DataFrame:
    """The covered strings as ranges, those that follow one another joined."""
    hit = np.flatnonzero(covered)
    begins = np.r_[True, (np.diff(hit) > 1) | (np.diff(phrase[hit]) > 0)][:len(hit)]
    first, last = hit[begins], hit[np.r_[begins[1:], True][:len(hit)]]
    found = rows.iloc[phrase[first]]
    return found[["block", "row"]].assign(start=found["start"] + offset[first],
                                          stop=found["start"] + offset[last] + LENGTH)


def covered_suffixes(rows: pd.DataFrame) -> pd.DataFrame:
    """Strings of the phrases that also start in a phrase of a smaller document, as ranges."""
    rows = rows[rows.duplicated("trigger", keep=False)]
    if rows.empty:
        return rows[["block", "row", "start", "stop"]]
    _, phrase, offset, _, covered = _strings(rows)
    return _covered(rows, phrase, offset, covered)


def single_strings(rows: pd.DataFrame) -> Iterator[pa.Table]:
    """Strings of a block's phrases as candidates of their own, from their smallest document only.

    Those of the other documents are settled. Where a string overlaps itself, as in a run of one
    character, its places are one range.
    """
    rows = rows.sort_values("trigger", kind="stable")
    trigger = rows["trigger"].to_numpy()
    batch = np.cumsum(rows["phrase"].str.len().to_numpy(np.int64)) // BATCH_BYTES
    for _, some in rows.groupby(batch[np.searchsorted(trigger, trigger)]):
        suffix, phrase, offset, group, covered = _strings(some)
        settled = _covered(some, phrase, offset, covered)
        yield pa.Table.from_pandas(settled.assign(
            trigger=settled["row"], single=False, phrase=None, doc_id=0), _CANDIDATES,
            preserve_index=False)
        order = np.lexsort((offset, phrase, group))
        order = order[~covered[order]]
        new = np.r_[True, (np.diff(group[order]) > 0) | (np.diff(phrase[order]) != 0)
                    | (np.diff(offset[order]) > LENGTH)]
        first, last = order[new], order[np.r_[new[1:], True]]
        found, start = some.iloc[phrase[first]], some["start"].to_numpy()[phrase[first]]
        strings = pa.FixedSizeBinaryArray.from_buffers(
            pa.binary(LENGTH), len(first), [None, pa.py_buffer(suffix[first].tobytes())])
        yield pa.table([
            found["trigger"], np.ones(len(first), bool), strings.cast(pa.binary()),
            found["doc_id"], found["block"], found["row"], start + offset[first],
            start + offset[last] + LENGTH], _CANDIDATES.names).cast(_CANDIDATES)


def repeated_ranges(candidates: DataFrame) -> DataFrame:
    """Removable byte ranges (block, row, start, stop) of the texts; they may overlap."""
    ranges = ["block", "row", "start", "stop"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, lead = pd.DataFrame(), pd.DataFrame()
        for rows in batches:
            settled = rows["phrase"].isna()
            yield rows.loc[settled, ranges]
            rows = pd.concat([lead, rows[~settled]], ignore_index=True)
            if rows.empty:
                continue
            key = rows[["trigger", "phrase"]]
            new = (key != key.shift()).any(axis=1).to_numpy()
            first = np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))
            doc = rows["doc_id"].to_numpy()
            repeat = doc > doc[first]
            yield rows.loc[repeat, ranges]
            fresh = rows[~repeat].iloc[len(lead):]
            held = pd.concat([held, fresh[~fresh["single"].astype(bool)]], ignore_index=True)
            lead = rows.iloc[[first[-1]]]
            if len(held) and held["phrase"].str.len().sum() >= BATCH_BYTES:
                last = held["trigger"] == held["trigger"].iloc[-1]
                yield covered_suffixes(held[~last])
                held = held[last]
        if len(held):
            yield covered_suffixes(held)

    return (candidates.repartition("trigger", F.when(F.col("single"), F.col("phrase")))
            .sortWithinPartitions("trigger", "phrase", "doc_id")
            .mapInPandas(compare, _RANGES))


def _cut(texts: pa.Table, ranges: pa.Table) -> pa.Table:
    """The texts of a block without the ranges."""
    texts = texts.sort_by("key")
    raw, owner, first = _joined(texts["text"])
    begin = first[np.asarray(ranges["row"])]
    depth = np.zeros(len(raw) + 1, np.int32)
    np.add.at(depth, begin + np.asarray(ranges["start"]), 1)
    np.add.at(depth, begin + np.asarray(ranges["stop"]), -1)
    out = np.cumsum(depth[:-1]) > 0
    edge = np.r_[True, owner[1:] != owner[:-1]][:len(raw)]  # a text's first byte
    start = np.flatnonzero(out & (edge | ~np.r_[False, out[:-1]][:len(raw)]))
    stop = np.flatnonzero(out & np.r_[edge[1:] | ~out[1:], True][:len(raw)]) + 1
    row = owner[start]

    def offsets(rows: np.ndarray) -> np.ndarray:
        return np.r_[0, np.cumsum(np.bincount(rows, minlength=len(texts)))].astype(np.int32)

    spans = pa.StructArray.from_arrays([pa.array(start - first[row]), pa.array(stop - first[row])],
                                       ["start", "stop"])
    kept = pa.Array.from_buffers(pa.binary(), len(texts), [
        None, pa.py_buffer(offsets(owner[~out])), pa.py_buffer(raw[~out].tobytes())])
    return pa.table({"doc_id": texts["doc_id"], "n_bytes": np.diff(first),
                     "removed": pa.ListArray.from_arrays(offsets(row), spans), "kept": kept})


def drop_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every document without the bytes that repeat from documents with smaller ids.

    Returns doc_id, n_bytes, removed (array of struct<start, stop>, maximal byte ranges) and kept
    (binary, the remaining bytes; a cut may fall inside a character). A NULL text is empty. Rows
    that repeat an id together with its text get equal results; texts that share an id don't
    remove each other. A document without an id stays whole and removes nothing elsewhere.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    blocks = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    dealt = (docs.withColumn("key", F.xxhash64("doc_id", "text"))
             .withColumn("block", F.pmod("key", F.lit(blocks)).cast("int")))
    texts = stored(dealt.filter((F.octet_length("text") >= LENGTH) & F.col("doc_id").isNotNull())
                   .select("doc_id", "key", "block", F.sha2("text", 256).alias("digest")), "texts")
    first = texts.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    copies = stored(texts.join(first, "digest").filter(F.col("doc_id") > F.col("first_id"))
                    .select("block", F.lit(-1).alias("shard"),
                            F.unhex(F.lpad(F.hex("key"), 16, "0")).alias("data")), "copies")
    ranges = repeated_ranges(repeat_candidates(dealt, copies, (blocks - 1).bit_length()))
    return dealt.groupBy("block").cogroup(ranges.groupBy("block")).applyInArrow(
        _cut, "doc_id long, n_bytes long, removed array<struct<start: long, stop: long>>, "
              "kept binary")


def repeated_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from every document, and a digest of what stays."""
    found = drop_repeated_text(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes",
                        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
