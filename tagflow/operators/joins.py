"""Lookups, anti joins against the ledger and logs, and top-1-per-key selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tagflow.schemas import LOG_TYPE_PICKING, LOG_TYPE_RECEIVING, SKU_IDS


def stage_type(kind: Column | str = "log_kind") -> Column:
    """Ledger type of a tag-log row: 'picking' for picking rows, else 'receiving'."""
    k = F.col(kind) if isinstance(kind, str) else kind
    return F.when(k == F.lit("picking"), F.lit(LOG_TYPE_PICKING)).otherwise(F.lit(LOG_TYPE_RECEIVING))


def top_one(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row per key in the given order.

    Written as row_number() = 1 so that Spark plans a WindowGroupLimit on both sides of the
    shuffle: each partition keeps one row per key before exchanging, which also tames a key
    that holds a large share of the rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def lookup_first(df: DataFrame, dim: DataFrame, key: str, order: str = "seq",
                 columns: dict[str, str] | None = None, prefix: str = "dim_") -> DataFrame:
    """Left join to one dimension row per key (lowest `order`), never fanning out.

    Adds found (a literal marker, so a matched row with NULL fields still counts as found),
    `{prefix}{order}` and the requested columns renamed by `columns`.
    """
    columns = columns or {}
    one = top_one(dim.filter(F.col(key).isNotNull()), [key], [F.col(order).asc()])
    right = one.select(F.col(key).alias("_k"), F.col(order).alias(prefix + order),
                       *[F.col(src).alias(dst) for src, dst in columns.items()],
                       F.lit(True).alias("found"))
    out = df.join(right, df[key] == right["_k"], "left").drop("_k")
    return out.withColumn("found", F.coalesce(F.col("found"), F.lit(False)))


def not_in_ledger(log: DataFrame, ledger: DataFrame, log_type: str | None = None,
                  key: str = "log_id") -> DataFrame:
    """Log rows whose key the ledger lacks for their stage (NOT EXISTS semantics).

    With log_type, every row is checked against that type; without it, each row's type comes
    from its log_kind. A NULL key never matches, so such rows are always kept.
    """
    led = ledger.filter(F.col(key).isNotNull())
    if log_type is not None:
        led = led.filter(F.col("log_type") == F.lit(log_type)).select(F.col(key).alias("_lk"))
        return log.join(led, log[key] == led["_lk"], "left_anti")
    led = led.select(F.col(key).alias("_lk"), F.col("log_type").alias("_lt"))
    cond = (log[key] == led["_lk"]) & (stage_type(log["log_kind"]) == led["_lt"])
    return log.join(led, cond, "left_anti")


def not_in_ledger_null_aware(log: DataFrame, ledger: DataFrame, key: str = "log_id",
                             log_type: str | None = None) -> DataFrame:
    """The NOT IN form of not_in_ledger, with SQL three-valued logic per stage type.

    If the stage's ledger keys include a NULL, no row of that stage survives; a NULL log key
    survives only when the stage's ledger is empty. Written as an ordinary anti join plus a
    per-type summary, so no broadcast nested-loop join is needed however large the ledger.
    """
    typed = log.withColumn("_st", F.lit(log_type) if log_type else stage_type(log["log_kind"]))
    led = ledger if log_type is None else ledger.filter(F.col("log_type") == F.lit(log_type))
    summary = led.groupBy(F.col("log_type").alias("_st")).agg(
        F.max(F.col(key).isNull().cast("int")).alias("_has_null"))
    keys = led.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("_lk"), F.col("log_type").alias("_lt"))
    rest = typed.join(keys, (typed[key] == keys["_lk"]) & (typed["_st"] == keys["_lt"]),
                      "left_anti")
    rest = rest.join(summary, "_st", "left")
    keep = F.col("_has_null").isNull() | ((F.col("_has_null") == 0) & F.col(key).isNotNull())
    return rest.filter(keep).drop("_st", "_has_null")


def new_rows_only(df: DataFrame, log: DataFrame, key: str = "id") -> DataFrame:
    """Rows whose key is not already in the log."""
    seen = log.select(F.col(key).alias("_seen")).filter(F.col("_seen").isNotNull())
    return df.join(seen, df[key] == seen["_seen"], "left_anti")


def sku_id(name: Column | str, sku_map: dict[str, str] = SKU_IDS) -> Column:
    """SKU id of a form column name (exact case); NULL for names outside the map.

    The map is a literal inside the expression, so the lookup needs no join at all.
    """
    n = F.col(name) if isinstance(name, str) else name
    pairs = []
    for k, v in sku_map.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), n)


def map_skus(df: DataFrame, sku_map: dict[str, str] = SKU_IDS, name: str = "sku_name") -> DataFrame:
    """Adds SKU (the id) and drops rows whose name is unmapped."""
    return df.withColumn("SKU", sku_id(name, sku_map)).filter(F.col("SKU").isNotNull())


def latest_per_tag(log: DataFrame, key: str = "rfid_id") -> DataFrame:
    """Newest row per tag: latest received_at, then highest seq, then highest pos."""
    return top_one(log, [key], [F.col("received_at").desc_nulls_last(),
                                F.col("seq").desc_nulls_last(), F.col("pos").desc_nulls_last()])


def latest_per_epc(reads: DataFrame, time_col: str = "read_time",
                   keys: tuple[str, ...] = ("hardwareKey", "epc")) -> DataFrame:
    """Newest read per reader and tag; a NULL time sorts oldest, ties go to the highest seq."""
    return top_one(reads, list(keys), [F.col(time_col).desc_nulls_last(),
                                       F.col("seq").desc_nulls_last()])


def take_batch(df: DataFrame, n: int, order: str = "seq") -> DataFrame:
    """The n rows with the lowest `order`, with their 1-based rank.

    orderBy + limit plans a TakeOrderedAndProject: each partition keeps its own n best rows
    and only those reach the final merge, so the cap costs no full sort or shuffle.
    """
    top = df.orderBy(F.col(order).asc()).limit(n)
    w = Window.orderBy(F.col(order).asc())
    return top.withColumn("rank", F.row_number().over(w))
