"""Filters, projections and reshaping: from staging rows to log rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from tagflow.functions import fill_id, present, quantity_or_zero, strip_ws, tag_tokens
from tagflow.functions.times import local_of_instant, read_time_text
from tagflow.schemas import (
    CLOSING_SKU, ENTRY_ID_COLUMNS, ENTRY_SKU_COLUMNS, INBOUND_CATEGORIES, OUTBOUND_CATEGORIES,
    PAYLOAD_ENVELOPE, PAYLOAD_RECORD, REASON_MISSING, REASON_UNSPECIFIED, REQUIRED_LOG_FIELDS,
    TICK, TICK_COLUMN,
)


def pending_rows(df: DataFrame, flag: str = "processed") -> DataFrame:
    """Rows whose progress flag is false. NULL is not pending.

    A text flag (a sheet cell) is pending when it strips and lower-cases to 'false'.
    """
    c = F.col(flag)
    if isinstance(df.schema[flag].dataType, T.StringType):
        return df.filter(F.lower(strip_ws(c)) == F.lit("false"))
    return df.filter(c == F.lit(False))


def awaits_formatting() -> Column:
    """A picking row that closes a session (selected_sku exactly 'END') and is not formatted."""
    return ((F.col("selected_sku") == F.lit(CLOSING_SKU)) & (F.col("is_formatted") == F.lit(False))
            & (F.col("is_processing") == F.lit(False)))


def completed_sessions(df: DataFrame) -> DataFrame:
    """Picking rows that close a session and await formatting."""
    return df.filter(awaits_formatting())


def scope_to(df: DataFrame, key: str, values=None) -> DataFrame:
    """Restrict a run to chosen keys: a Python collection, a DataFrame of keys, or all (None)."""
    if values is None:
        return df
    if isinstance(values, DataFrame):
        return df.join(values.select(F.col(key)), key, "left_semi")
    return df.filter(F.col(key).isin(list(values)))


def missing_fields(required: list[str] = REQUIRED_LOG_FIELDS) -> Column:
    """Comma-joined names of the required fields that are NULL or empty; NULL when none."""
    names = F.concat_ws(",", *[F.when(~present(c), F.lit(c)) for c in required])
    return F.when(names != F.lit(""), names)


def is_valid(required: list[str] = REQUIRED_LOG_FIELDS) -> Column:
    """Every required field is non-NULL and not ''. Whitespace-only values count as present."""
    cond = F.lit(True)
    for c in required:
        cond = cond & present(c)
    return cond


def split_valid(df: DataFrame, required: list[str] = REQUIRED_LOG_FIELDS
                ) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected); rejected rows carry reason 'missing field(s)'."""
    ok = is_valid(required)
    return (df.filter(ok),
            df.filter(~ok).withColumn("reason", F.lit(REASON_MISSING)))


def validate(df: DataFrame, required: list[str] = REQUIRED_LOG_FIELDS) -> DataFrame:
    """Adds valid, reason and missing to every row, so valid plus rejected is the input."""
    ok = is_valid(required)
    return (df.withColumn("valid", ok)
              .withColumn("reason", F.when(~ok, F.lit(REASON_MISSING)))
              .withColumn("missing", missing_fields(required)))


def is_open(tick_col: str = TICK_COLUMN) -> Column:
    """An entry is open unless its stripped tick is exactly the check mark."""
    return ~strip_ws(tick_col).eqNullSafe(F.lit(TICK))


def open_entries(df: DataFrame, tick_col: str = TICK_COLUMN) -> DataFrame:
    return df.filter(is_open(tick_col))


def movement_sign(category: str = "category", inbound: list[str] = INBOUND_CATEGORIES,
                  outbound: list[str] = OUTBOUND_CATEGORIES) -> Column:
    """+1 for an inbound category, -1 for an outbound one, NULL otherwise (exact match)."""
    c = F.col(category)
    return (F.when(c.isin(inbound), F.lit(1)).when(c.isin(outbound), F.lit(-1))
            .cast("int"))


def classify_movements(df: DataFrame, inbound: list[str] = INBOUND_CATEGORIES,
                       outbound: list[str] = OUTBOUND_CATEGORIES) -> DataFrame:
    """Adds sign and drops entries of other categories."""
    return (df.withColumn("sign", movement_sign("category", inbound, outbound))
              .filter(F.col("sign").isNotNull()))


def explode_tag_list(df: DataFrame, list_col: str, keep: list[str] | None = None) -> DataFrame:
    """One row per stripped, non-empty token of a comma-separated tag list.

    pos is the 0-based index among kept tokens; repeats and case are kept.
    """
    keep = keep if keep is not None else [c for c in df.columns if c != list_col]
    return df.select(*keep, F.posexplode(tag_tokens(list_col)).alias("pos", "rfid_id"))


def assign_ids(df: DataFrame, prefix: str, col: str = "log_id", seq: str = "seq") -> DataFrame:
    """Fill NULL or empty ids with prefix + seq; adds 'generated'."""
    return (df.withColumn("generated", ~present(col))
              .withColumn(col, fill_id(col, prefix, seq)))


def to_tag_log(exploded: DataFrame, source: str, received_at: Column) -> DataFrame:
    """Shape exploded tags as handheld or picking log rows."""
    return exploded.select(
        F.col("seq").cast("bigint").alias("seq"), F.col("pos").cast("int").alias("pos"),
        "log_id", "rfid_id", "warehouse_name", "listing_id",
        F.lit(source).alias("source"), received_at.alias("received_at"),
        F.lit(False).alias("processed"))


def to_read_log(df: DataFrame) -> DataFrame:
    """Keep the read-log columns of a staged read and mark it unprocessed."""
    return df.select("seq", "id", "read_timestamp", "hardwareKey", "commandCode", "tagRecNums",
                     "epc", "antNo", "len", F.lit(False).alias("processed"))


def to_skip_log(df: DataFrame, log_type: str | Column, logged_at: Column,
                reason: str | Column | None = None) -> DataFrame:
    """Shape rejected rows as skip-log rows; a missing reason becomes 'unspecified'."""
    r = F.col("reason") if reason is None else (F.lit(reason) if isinstance(reason, str) else reason)
    t = F.lit(log_type) if isinstance(log_type, str) else log_type
    rid = F.col("rfid_id") if "rfid_id" in df.columns else F.lit(None).cast("string")
    return df.select(
        F.col("log_id"), rid.alias("rfid_id"), t.alias("log_type"),
        F.coalesce(r, F.lit(REASON_UNSPECIFIED)).alias("reason"),
        F.col("received_at").cast("timestamp_ntz").alias("received_at"),
        logged_at.alias("logged_at"))


# Fixed-reader messages -----------------------------------------------------------------

def decode_payloads(df: DataFrame, col: str = "body") -> DataFrame:
    """Adds is_object, env (the decoded envelope) and recs (decoded records, in order).

    Keys are case-sensitive; JSON numbers land in text fields as their decimal text.
    A record that is not an object decodes to NULL fields without voiding the others.
    """
    body = F.col(col)
    env = F.from_json(body, PAYLOAD_ENVELOPE)
    # Inside brackets, text after the object makes a second element or breaks the array.
    alone = F.size(F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>")) == 1
    is_object = F.json_object_keys(body).isNotNull() & F.coalesce(alone, F.lit(False))
    return (df.withColumn("is_object", is_object)
              .withColumn("env", env)
              .withColumn("recs", F.transform(F.col("env.tagRecords"),
                                              lambda r: F.from_json(r, PAYLOAD_RECORD))))


def payload_ok() -> Column:
    """Accepted message: a JSON object with commandCode, hardwareKey and a non-empty tagRecords."""
    return (F.col("is_object") & present("env.commandCode") & present("env.hardwareKey")
            & F.coalesce(F.size("env.tagRecords") > F.lit(0), F.lit(False)))


def parse_payloads(df: DataFrame, col: str = "body") -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) reader messages. tagRecNums is never checked against the records."""
    d = decode_payloads(df, col)
    ok = payload_ok()
    rejected = d.filter(~ok).select(
        "seq", col, F.when(~F.col("is_object"), F.lit("not json"))
                     .otherwise(F.lit("missing fields")).alias("reason"))
    return d.filter(ok), rejected


def explode_tag_records(decoded: DataFrame) -> DataFrame:
    """One row per tag record of a decoded message, repeating the envelope fields.

    Epc becomes epc and Len becomes len; a record without Epc is kept with a NULL epc.
    """
    return decoded.select(
        "*", F.posexplode("recs").alias("pos", "rec")
    ).select(
        *[c for c in decoded.columns if c not in ("env", "recs", "is_object")],
        "pos",
        F.col("env.commandCode").alias("commandCode"),
        F.col("env.hardwareKey").alias("hardwareKey"),
        F.col("env.tagRecNums").alias("tagRecNums"),
        F.col("rec.Epc").alias("epc"), F.col("rec.antNo").alias("antNo"),
        F.col("rec.Len").alias("len"))


def to_staged_reads(records: DataFrame, id_col: Column) -> DataFrame:
    """Staged reads from exploded records of accepted messages."""
    return records.select(
        F.col("seq"), F.col("pos").cast("int").alias("pos"), id_col.alias("id"),
        read_time_text(local_of_instant("arrived_at")).alias("read_timestamp"),
        "hardwareKey", "epc", "commandCode", "tagRecNums", "antNo", "len",
        F.lit(False).alias("is_sync"), F.lit(False).alias("processed"))


# Stock form ----------------------------------------------------------------------------

def sku_columns(df: DataFrame, id_cols: list[str] = ENTRY_ID_COLUMNS,
                tick_col: str = TICK_COLUMN) -> list[str]:
    """Every column after the fixed ones, except the tick, is a possible SKU."""
    return [c for c in df.columns if c not in id_cols and c != tick_col]


def unpivot_cells(df: DataFrame, id_cols: list[str] = ENTRY_ID_COLUMNS,
                  sku_cols: list[str] | None = None, extra: list[str] | None = None) -> DataFrame:
    """Wide to long: one row per entry and SKU column, with the raw text in 'cell'."""
    sku_cols = sku_cols or [c for c in ENTRY_SKU_COLUMNS if c in df.columns]
    keep = id_cols + (extra or [])
    return df.select(*keep, *[F.col(c).cast("string") for c in sku_cols]).unpivot(
        keep, sku_cols, "sku_name", "cell")


def unpivot_entries(df: DataFrame, id_cols: list[str] = ENTRY_ID_COLUMNS,
                    sku_cols: list[str] | None = None, extra: list[str] | None = None,
                    categories: list[str] | None = None) -> DataFrame:
    """Known-category entries as one row per SKU cell with a non-zero parsed quantity.

    Blank and unparseable cells count as 0 and are dropped; negatives are kept.
    """
    cats = categories or (INBOUND_CATEGORIES + OUTBOUND_CATEGORIES)
    known = df.filter(F.col("category").isin(cats))
    return (unpivot_cells(known, id_cols, sku_cols, extra)
            .withColumn("qty", quantity_or_zero("cell"))
            .filter(F.col("qty") != F.lit(0))
            .drop("cell"))
