"""Byte-level BPE encoding and decoding as a tree reduction over each text.

A text is cut in halves until the pieces are short; pieces are encoded on their own and joined
pairwise. At a join only a window around the cut is encoded again. It grows until it begins and
ends at an edge between a letter and white space: the split pattern always cuts there, whatever
surrounds it, so the tokens outside the window are those of the whole text. Decoding
concatenates the bytes of the pieces up the same tree.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf

from tagflow.llm.tables import read_table

#: How the vocabulary's tokenizer cuts a text before it merges bytes.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
PIECE_CHARS = 1 << 14
#: Texts whose ids and bytes a task holds before it hands them on.
ROWS_AT_ONCE = 256
EDGE = re.compile(r"(?<=[A-Za-z])(?=[ \n])")


class TreeBpe:
    """Encodes and decodes by tree reduction with the merge ranks of a rank file."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN, piece: int = PIECE_CHARS):
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in map(bytes.split, rank_file.splitlines())}
        self.bpe = tiktoken.Encoding("byte-bpe", pat_str=pattern, mergeable_ranks=ranks,
                                     special_tokens={})
        self.piece = piece

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.bpe.encode_ordinary(text), dtype="<u4")

    def encode(self, text: str) -> np.ndarray:
        """Token ids of the text, as little-endian unsigned 32-bit integers."""
        if len(text) <= self.piece:
            return self._ids(text)
        half = len(text) // 2
        left, right = text[:half], text[half:]
        return self._join(left, self.encode(left), right, self.encode(right))

    def _join(self, left: str, left_ids: np.ndarray, right: str,
              right_ids: np.ndarray) -> np.ndarray:
        width = 32
        while True:
            before, after = left[-width:], right[:width]
            start = max((m.start() for m in EDGE.finditer(before)), default=None)
            end = next((m.start() for m in EDGE.finditer(after)), None)
            start = 0 if start is None and width >= len(left) else start
            end = len(after) if end is None and width >= len(right) else end
            if start is not None and end is not None:
                break
            width *= 2
        before, after = before[start:], after[:end]
        return np.concatenate([left_ids[:len(left_ids) - len(self._ids(before))],
                               self._ids(before + after),
                               right_ids[len(self._ids(after)):]])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        if len(ids) <= self.piece:
            return self.bpe.decode_bytes(ids.tolist())
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


def bpe_codes(text: str, vocabulary: str) -> Column:
    """Column struct<token_ids, decoded> of a text column, for a rank file that is read here once.

    token_ids are packed as little-endian unsigned 32-bit integers; decoded is what they decode to.
    """
    with open(vocabulary, "rb") as f:
        rank_file = f.read()

    @arrow_udf("token_ids binary, decoded binary")
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = TreeBpe(rank_file)  # for this task only: idle workers hold no vocabulary
        for texts in batches:
            for start in range(0, len(texts), ROWS_AT_ONCE):
                ids = [bpe.encode(text.as_py() or "") for text in texts[start:start + ROWS_AT_ONCE]]
                yield pa.StructArray.from_arrays(
                    [pa.array([i.tobytes() for i in ids], pa.binary()),
                     pa.array(map(bpe.decode, ids), pa.binary())], ["token_ids", "decoded"])

    return code(F.col(text))


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id",
                     text_col: str = "text", keep: list[str | Column] | None = None) -> DataFrame:
    """Tokens and decoded bytes of every document, row by row.

    Returns the id, the columns listed in `keep`, n_tokens, token_ids (binary, four little-endian
    bytes an id) and decoded (binary). A NULL text is an empty one: no tokens, no bytes.
    """
    coded = docs.select(id_col, *(keep or []), bpe_codes(text_col, vocabulary).alias("_codes"))
    return coded.select(*coded.columns[:-1],
                        (F.octet_length("_codes.token_ids") / 4).cast("long").alias("n_tokens"),
                        "_codes.token_ids", "_codes.decoded")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them.

    The vocabulary lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = encode_documents(read_table(spark, folder, "documents"), vocabulary)
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
