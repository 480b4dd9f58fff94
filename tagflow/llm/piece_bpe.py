"""SentencePiece encoding and decoding for merge-type vocabularies with byte fallback.

A mark goes before the text and in place of each space. Encoding starts from single characters and
keeps an agenda of neighbouring pairs that form a piece, best score first, the leftmost of equals.
The pair on top is joined and its new neighbours go on the agenda, until nothing can be joined.
What is no piece then becomes its UTF-8 bytes.

The vocabulary tells which characters never stand side by side in a piece. Nothing is joined across
such places, so a text is cut there, into words for the most part. Words are encoded on their own
and kept for the next texts; those new to a batch are checked together against the sentencepiece
library.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from tagflow.llm.tables import read_table

MARK = "▁"
#: Words that a task keeps encoded, and the longest word it keeps.
KNOWN_WORDS = 500_000
KNOWN_CHARS = 64
#: Texts whose ids a task holds before it hands them on.
ROWS_AT_ONCE = 256


def _word_pattern(pairs: set[str]) -> str:
    """Pattern of the words into which texts are cut, given all neighbours within pieces.

    A word is a run of letters or of other characters, with the marks before it. Letters that stand
    beside other characters in a piece count as such, and so do their neighbours.
    """
    if any(b == MARK != a for a, b in pairs):
        return ".+"
    letters = {c for pair in pairs for c in pair if c.isalpha()}
    while mixed := {c for a, b in pairs if a != MARK and (a in letters) != (b in letters)
                    for c in (a, b) if c in letters}:
        letters -= mixed
    run = "".join(map(re.escape, sorted(letters)))
    return f"{MARK}*[{run}]+|{MARK}*[^{MARK}{run}]+|{MARK}+" if run else f"{MARK}*[^{MARK}]+|{MARK}+"


class PieceBpe:
    """Encodes and decodes with the pieces and scores of a SentencePiece model file."""

    def __init__(self, model: bytes):
        self.library = lib = SentencePieceProcessor(model_proto=model)
        plain = [i for i in range(lib.get_piece_size())
                 if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i))]
        self.pieces = {lib.id_to_piece(i): i for i in plain}
        self.order = {lib.id_to_piece(i): -lib.get_score(i) for i in plain}
        self.bytes = [lib.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        pairs = {piece[i - 1:i + 1] for piece in self.pieces for i in range(1, len(piece))}
        if (lib.unk_id() in self.bytes or any(map(lib.is_unused, plain))
                or lib.normalize("a \n") != f"{MARK}a{MARK}\n" or any("\n" in p for p in pairs)):
            raise ValueError("the model needs a piece for each byte, none for joined line ends, no "
                             "unused pieces, and texts must be taken as they are")
        self.words = re.compile(_word_pattern(pairs), re.DOTALL)
        self.apart = len(lib.encode("\n"))
        self.known: dict[str, bytes] = {}

    def merge(self, word: str) -> bytes:
        """Ids of a normalised text, as 32-bit integers, by joining its best pairs first."""
        order, parts = self.order, list(word)
        end = len(parts)
        right, left = list(range(1, end + 1)), list(range(-1, end - 1))
        agenda = [(order[pair], i, pair) for i, pair in enumerate(map(add, parts, parts[1:]))
                  if pair in order]
        heapify(agenda)
        while agenda:
            _, i, joined = heappop(agenda)
            j = right[i]
            if j == end or parts[i] + parts[j] != joined:
                continue  # one of the two has been joined with another since
            before, after = left[i], right[j]
            parts[i], parts[j], right[i], right[j] = joined, "", after, end
            if after < end:
                left[after] = i
                pair = joined + parts[after]
                if pair in order:
                    heappush(agenda, (order[pair], i, pair))
            if before >= 0:
                pair = parts[before] + joined
                if pair in order:
                    heappush(agenda, (order[pair], before, pair))
        ids = array("i")
        for part in filter(None, parts):
            if part in self.pieces:
                ids.append(self.pieces[part])
            else:
                ids.extend(self.bytes[byte] for byte in part.encode())
        return ids.tobytes()

    def check(self, words: list[str], ids: list[bytes]) -> None:
        """Raise an error if the library encodes one of the words in another way."""
        texts = ["\n" + word.replace(MARK, " ") for word in words]  # a line end joins with nothing
        for word, own, other in zip(words, ids, self.library.encode(texts, num_threads=1)):
            if own != array("i", other[self.apart:]).tobytes():
                raise ValueError(f"ids differ from those of the library: {word[:80]!r}")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as 32-bit integers."""
        cut = [self.words.findall(text) for text in self.library.normalize(texts)]
        new = list(set().union(*cut).difference(self.known))
        ids = list(map(self.merge, new))
        self.check(new, ids)
        self.known.update(zip(new, ids))
        out = [b"".join(map(self.known.__getitem__, words)) for words in cut]
        for word in new:
            if len(word) > KNOWN_CHARS:
                del self.known[word]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        return out

    def decode(self, ids: list[bytes]) -> list[str]:
        """The texts that ids packed as 32-bit integers stand for."""
        return self.library.decode([array("i", x).tolist() for x in ids], num_threads=1)


@lru_cache(maxsize=2)
def _piece_bpe(model: bytes) -> PieceBpe:
    return PieceBpe(model)


def piece_codes(text: str, model_file: str) -> Column:
    """Column struct<token_ids, decoded> of a text column, for a model file that is read here once."""
    with open(model_file, "rb") as f:
        model = f.read()

    @arrow_udf("token_ids array<int>, decoded string")
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _piece_bpe(model)
        for texts in batches:
            for start in range(0, len(texts), ROWS_AT_ONCE):
                ids = bpe.encode([t or "" for t in texts[start:start + ROWS_AT_ONCE].to_pylist()])
                ends = np.cumsum([0, *map(len, ids)]) // 4
                packed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(
                    np.frombuffer(b"".join(ids), np.int32)))
                yield pa.StructArray.from_arrays([packed, pa.array(bpe.decode(ids), pa.string())],
                                                 ["token_ids", "decoded"])

    return code(F.col(text))


def encode_with_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Token ids of every document, without begin and end ids, and the text decoded from them.

    Returns the id, token_ids (array<int>) and decoded. A NULL text is an empty one, which has no
    tokens. Characters that the model lacks become their bytes.
    """
    return (docs.select(id_col, piece_codes(text_col, model_file).alias("_codes"))
            .select(id_col, "_codes.token_ids", "_codes.decoded"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them.

    The model lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = encode_with_pieces(read_table(spark, folder, "documents"), model_file)
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
