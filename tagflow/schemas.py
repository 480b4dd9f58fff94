"""Declared schemas of every table the jobs read, plus the fixed domain constants.

Every column is nullable: the staging tables are filled by forms and readers that
send whatever they have. Jobs read with these schemas instead of inferring them.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, B, L, I = T.StringType(), T.BooleanType(), T.LongType(), T.IntegerType()
NTZ, TS, D = T.TimestampNTZType(), T.TimestampType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


HANDHELD_SUBMISSIONS = _struct(
    ("seq", L), ("log_id", S), ("rfid_list", S), ("warehouse_name", S),
    ("listing_id", S), ("processed", B))

PICKING_DETAILS = _struct(
    ("seq", L), ("log_id", S), ("cleaning_id", S), ("selected_sku", S),
    ("scanned_rfid_list_str", S), ("is_formatted", B), ("is_processing", B))

CLEANING_TOURS = _struct(
    ("seq", L), ("cleaning_id", S), ("listing_id", S), ("room_name_common_area_name", S))

READER_MESSAGES = _struct(("seq", L), ("arrived_at", TS), ("body", S))

TAG_READS = _struct(
    ("seq", L), ("id", S), ("read_timestamp", S), ("hardwareKey", S), ("epc", S),
    ("commandCode", S), ("tagRecNums", S), ("antNo", S), ("len", S),
    ("is_sync", B), ("processed", B))

TAG_LOG = _struct(
    ("seq", L), ("pos", I), ("log_kind", S), ("log_id", S), ("rfid_id", S),
    ("warehouse_name", S), ("listing_id", S), ("source", S), ("hardwareKey", S),
    ("received_at", NTZ), ("processed", B))

TAG_INVENTORY = _struct(
    ("rfid_id", S), ("status", S), ("epc", S), ("hardwareKey", S),
    ("read_timestamp", S), ("listing_id", S), ("wh_name", S))

PROCESSED_LEDGER = _struct(("log_id", S), ("rfid_id", S), ("log_type", S), ("processed_at", TS))

SKIPPED_TAGS = _struct(
    ("log_id", S), ("rfid_id", S), ("log_type", S), ("reason", S),
    ("received_at", NTZ), ("logged_at", TS))

ENTRY_ID_COLUMNS = ["transaction_id", "entry_date", "user_name", "warehouse_id",
                    "warehouse_name", "category"]
ENTRY_SKU_COLUMNS = ["BathMat", "BathTowel", "DoubleDuvetCover", "DoubleSheets", "HandTowel",
                     "SingleDuvetCover", "pillowcase", "singleSheets", "FaceTowel"]
TICK_COLUMN = "tick"
STOCK_ENTRIES = _struct(*[(c, S) for c in ENTRY_ID_COLUMNS + ENTRY_SKU_COLUMNS + [TICK_COLUMN]])

STOCK_BALANCES = _struct(
    ("seq", L), ("listing_id", S), ("SKU", S), ("current_quantity", L), ("recorded_at", D))

READER_SITES = _struct(("hardwareKey", S), ("listing_id", S), ("warehouse_name", S))

# Read log written by the read-sync jobs: the staged read without is_sync.
READ_LOG = _struct(
    ("seq", L), ("id", S), ("read_timestamp", S), ("hardwareKey", S), ("commandCode", S),
    ("tagRecNums", S), ("epc", S), ("antNo", S), ("len", S), ("processed", B))

# Shape of the handheld and picking tag logs written by the sync jobs.
SOURCE_TAG_LOG = _struct(
    ("seq", L), ("pos", I), ("log_id", S), ("rfid_id", S), ("warehouse_name", S),
    ("listing_id", S), ("source", S), ("received_at", NTZ), ("processed", B))

# Staged read produced from a reader message.
STAGED_READ = _struct(
    ("seq", L), ("pos", I), ("id", S), ("read_timestamp", S), ("hardwareKey", S), ("epc", S),
    ("commandCode", S), ("tagRecNums", S), ("antNo", S), ("len", S),
    ("is_sync", B), ("processed", B))

# Envelope posted by fixed readers. tagRecords is decoded one record at a time, so that a
# record that is not an object does not void the whole array.
PAYLOAD_ENVELOPE = _struct(
    ("commandCode", S), ("hardwareKey", S), ("tagRecNums", S), ("tagRecords", T.ArrayType(S)))
PAYLOAD_RECORD = _struct(("Epc", S), ("antNo", S), ("Len", S))

# Log rows applied to the inventory that have no log_id, which the ledger can't mark as done.
APPLIED_ROWS = T.StructType([T.StructField("seq", T.LongType())])

# Log rows a refresh found: new ones (fresh) count as newer than those of the log.
PENDING_WORK = T.StructType([*TAG_LOG.fields, T.StructField("fresh", T.BooleanType()),
                             T.StructField("valid", T.BooleanType())])

REFRESH_SUMMARIES = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("run_ts", T.TimestampType()),
    T.StructField("stage", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("pending", T.LongType()), T.StructField("updated", T.LongType()),
    T.StructField("skipped", T.LongType())])

TABLES: dict[str, T.StructType] = {
    "refresh_summaries": REFRESH_SUMMARIES,
    "applied_rows": APPLIED_ROWS,
    "read_log": READ_LOG,
    "handheld_submissions": HANDHELD_SUBMISSIONS,
    "picking_details": PICKING_DETAILS,
    "cleaning_tours": CLEANING_TOURS,
    "reader_messages": READER_MESSAGES,
    "tag_reads": TAG_READS,
    "tag_log": TAG_LOG,
    "tag_inventory": TAG_INVENTORY,
    "processed_ledger": PROCESSED_LEDGER,
    "skipped_tags": SKIPPED_TAGS,
    "stock_entries": STOCK_ENTRIES,
    "stock_balances": STOCK_BALANCES,
    "reader_sites": READER_SITES,
}

# Constants the inventory rules depend on.
HANDHELD_SOURCE = "AppSheet"          # source of handheld and picking log rows
CLOSING_SKU = "END"                   # selected_sku of the row that closes a picking session
STATUS_RECEIVING = "receiving"        # inventory status after a receiving merge
STATUS_PICKING = "Picking"            # inventory status after a picking merge (capital P)
LOG_TYPE_RECEIVING = "receiving"      # ledger and skip-log type of both receiving stages
LOG_TYPE_PICKING = "picking"          # ledger and skip-log type of the picking stage
REASON_MISSING = "missing field(s)"
REASON_EMPTY_LIST = "empty rfid list"
REASON_UNKNOWN_TOUR = "unknown cleaning_id"
REASON_UNSPECIFIED = "unspecified"
REQUIRED_LOG_FIELDS = ["rfid_id", "listing_id", "warehouse_name"]
HANDHELD_ID_PREFIX = "log_hs"         # generated log_id of a handheld row: prefix + seq
PICKING_ID_PREFIX = "log_pd"          # generated log_id of a picking row: prefix + seq
INVENTORY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
READ_TIME_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
LOCAL_OFFSET_HOURS = 9                # local time is Japan wall clock, UTC+9, no DST

# Stock form: tick marking an applied entry (U+2714 U+FE0F) and the movement categories.
TICK = "✔️"
INBOUND_CATEGORIES = ["1_通常入庫", "2_追加発注入庫"]
OUTBOUND_CATEGORIES = ["3_通常出庫", "4_横持ち出庫", "5_不具合品"]

# SKU name (form column) to SKU id of the balance table. Form columns outside this map
# (such as FaceTowel) never change a balance.
SKU_IDS = {
    "BathMat": "402117",
    "BathTowel": "402118",
    "HandTowel": "402119",
    "DoubleDuvetCover": "402131",
    "DoubleSheets": "402132",
    "SingleDuvetCover": "402141",
    "singleSheets": "402142",
    "pillowcase": "402150",
}
