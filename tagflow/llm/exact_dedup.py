"""Exact deduplication that takes very frequent texts out of the shuffle.

A Misra-Gries pass over the text digests finds every digest that holds more than a share
`support` of the rows. At most 1/support digests can, so their exact counts are broadcast and
their rows settled where they are read. The other digests are grouped by an ordinary shuffle,
in which no digest is frequent.

Texts are equal when they are identical after each run of white space becomes one space; a NULL
text counts as empty. Rows that repeat an id together with its text are one document, counted
as often as it occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tagflow.llm.tables import SPACES, read_table, stored

SUPPORT = 0.001
#: Bits in a bitmap of Spark's bitmap functions.
BITMAP_BITS = 32768
BITS_PER_ID = 64
#: Bitmaps sent to the rows at most: 8 MB.
MAX_BITMAPS = 2048


def text_digest(text: str) -> Column:
    """SHA-256 of the text in UTF-8 with each run of white space as one space."""
    plain = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACES, " ")
    return F.sha2(plain.cast("binary"), 256)


def _totals(digests: DataFrame) -> DataFrame:
    return digests.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"),
                                              F.sum("n_rows").alias("group_size"))


def frequent_digests(digests: DataFrame, support: float = SUPPORT) -> DataFrame:
    """Id to keep and exact row count of the frequent digests: at most 1/support rows."""
    candidates = (digests.freqItems(["text_sha256"], support)
                  .select(F.explode("text_sha256_freqItems").alias("text_sha256")))
    return stored(_totals(digests.join(F.broadcast(candidates), "text_sha256", "left_semi")),
                  "frequent-digests")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     support: float = SUPPORT) -> DataFrame:
    """The group of equal texts that each document belongs to.

    Returns doc_id, keep_id (smallest id of the group), group_size (rows), kept (this document
    is the one that stays), text_sha256 and n_rows (rows repeating this id and text). An empty
    table gives an empty result; other columns of docs play no part.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), text_digest(text_col).alias("text_sha256"))
    digests = stored(rows.groupBy("doc_id", "text_sha256").agg(F.count("*").alias("n_rows")),
                     "digests")
    frequent = F.broadcast(frequent_digests(digests, support))
    other = digests.join(frequent, "text_sha256", "left_anti")
    grouped = digests.join(frequent, "text_sha256").unionByName(
        other.join(_totals(other), "text_sha256"))
    return grouped.select("doc_id", "keep_id", "group_size",
                          F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                          "text_sha256", "n_rows")


def _with_listed(docs: DataFrame, id_col: str, listed: DataFrame) -> DataFrame:
    """docs with the column _listed: false only where the id is not among listed["doc_id"].

    The ids set bits in bitmaps of 4 KB, which are sent to the rows. About one other id in
    BITS_PER_ID shares a bit with a listed one, more of them once MAX_BITMAPS are in use.
    """
    bitmaps = min(listed.count() * BITS_PER_ID // BITMAP_BITS + 1, MAX_BITMAPS)

    def place(key: str) -> Column:  # the bitmap functions count from 1
        return F.pmod(F.xxhash64(key), F.lit(bitmaps * BITMAP_BITS)) + 1

    bits = (listed.groupBy(F.bitmap_bucket_number(place("doc_id")).alias("_bitmap"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place("doc_id"))).alias("_bits")))
    at = F.bitmap_bit_position(place(id_col))
    byte = F.substring("_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (at % 8).cast("int")) == 1
    return (docs.join(F.broadcast(bits), F.bitmap_bucket_number(place(id_col)) == F.col("_bitmap"),
                      "left")
            .select(*docs.columns, F.coalesce(is_set, F.lit(False)).alias("_listed")))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          support: float = SUPPORT) -> DataFrame:
    """docs with one row per group of equal texts, in the columns it came with.

    Rows whose id shows that they are neither dropped nor repeated stay where they are, however
    many others are dropped. Only the rest are compared by id and text, for which they may be
    shuffled.
    """
    found = stored(exact_duplicates(docs, id_col, text_col, support)
                   .filter(~F.col("kept") | (F.col("n_rows") > 1))
                   .select("doc_id", "text_sha256", "kept"), "exact-duplicates")
    marked = _with_listed(docs, id_col, found)
    dropped = found.filter(~F.col("kept")).select(F.col("doc_id").alias("_id"),
                                                  F.col("text_sha256").alias("_digest"))
    compared = marked.filter("_listed").withColumn("_text_digest", text_digest(text_col))
    one_of_each = (compared.join(dropped, F.col(id_col).eqNullSafe(F.col("_id"))
                                 & (F.col("_text_digest") == F.col("_digest")), "left_anti")
                   .dropDuplicates([id_col, "_text_digest"]))
    return (marked.filter(~F.col("_listed")).select(*docs.columns)
            .unionByName(one_of_each.select(*docs.columns)))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the equal documents stays, for every document."""
    found = exact_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
