"""Mixing overlapping sources to target weights.

Documents are added up by the set of sources they belong to. A minimum-cost flow routes the words
of these patterns to the sources' quotas: a pattern may be used `max_copies` times, and each
further copy costs more than the one before, so nothing repeats while unused words are left.
The flow says how often each pattern's documents are taken; the last, partial copy goes to the
documents that come first in a seeded order.

The driver sees one row per pattern, never a document. Patterns are combinations of named
sources; more than `MAX_PATTERNS` of them is an error rather than a plan that can't be held.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tagflow.llm.tables import WORD, read_table, stored

MAX_COPIES = 3
MAX_PATTERNS = 100_000
WEIGHTS = (1, 2, 3)


def word_count(text: str = "text") -> Column:
    """Number of words in a text, 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS,
                   max_copies: int = MAX_COPIES) -> dict[str | None, float]:
    """Target words per source: shares of all words by weight, at most max_copies of its size.

    Sources take the weights in turn, in code-point order with NULL last. What a source can't
    take is shared again by weight among the others until none is above its limit.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, target = float(sum(sizes.values())), set(names), {}
    while open_:
        total = sum(weight[s] for s in open_)
        share = {s: left * weight[s] / total for s in names if s in open_}
        full = [s for s in share if share[s] > max_copies * sizes[s]]
        if not full:
            return target | share
        for s in full:
            target[s] = float(max_copies * sizes[s])
            left -= target[s]
            open_.remove(s)
    return target


def route_words(words: list[int], members: list[list], quotas: dict, max_copies: int) -> list[int]:
    """Words to take of each pattern so that the quotas fill at the least cost of repetition.

    words[p] are the pattern's words, members[p] the sources it counts for. The cost lies only
    on the arcs into the patterns and rises with each copy, so the cheapest flow is found by
    opening one copy after the other and filling all paths that remain, those that move words
    already routed from one source to another included.
    """
    room = {s: round(q) for s, q in quotas.items()}
    users: dict = {}
    for p, sources in enumerate(members):
        for s in set(sources):
            users.setdefault(s, []).append(p)
    routed: dict = {}
    taken = [0] * len(words)
    for _ in range(max_copies):
        supply = list(words)
        for start in range(len(words)):
            while supply[start] > 0:
                path = _open_path(start, members, users, room, routed)
                if path is None:
                    break
                flow = min([supply[start], room[path[-1][1]],
                            *(routed[back, s] for (_, s), (back, _) in zip(path, path[1:]))])
                for (p, s), (back, _) in zip(path, path[1:]):
                    routed[p, s] = routed.get((p, s), 0) + flow
                    routed[back, s] -= flow
                routed[path[-1]] = routed.get(path[-1], 0) + flow
                room[path[-1][1]] -= flow
                supply[start] -= flow
                taken[start] += flow
    return taken


def _open_path(start: int, members: list, users: dict, room: dict, routed: dict) -> list | None:
    """Shortest chain of (pattern, source) from start to a source with room.

    Each step but the last moves words of the next pattern away from the step's source.
    """
    seen, queue = {start}, deque([(start, [])])
    while queue:
        p, path = queue.popleft()
        for s in members[p]:
            if room.get(s, 0) > 0:
                return [*path, (p, s)]
        for s in members[p]:
            for other in users[s]:
                if other not in seen and routed.get((other, s), 0) > 0:
                    seen.add(other)
                    queue.append((other, [*path, (p, s)]))
    return None


def _edge_of_part(rows: DataFrame, digit: str, part: str) -> DataFrame:
    """Per pattern, the value of `digit` in which the running size passes `part`, and the rest."""
    order = Window.partitionBy("pattern").orderBy(digit)
    sums = rows.groupBy("pattern", digit, part).agg(F.sum("size").alias("size"))
    before = F.sum("size").over(order) - F.col("size")
    return (sums.withColumn("rest", F.col(part) - before)
            .filter((F.col("rest") >= 0) & (F.col("rest") < F.col("size")))
            .select("pattern", F.col(digit).alias(f"{digit}_edge"),
                    F.col("rest").alias(f"{digit}_rest")))


def mix(docs: DataFrame, quotas: dict, sources: str = "sources", size: str = "size",
        id_col: str = "doc_id", max_copies: int = MAX_COPIES, seed: int = 0) -> DataFrame:
    """docs with a column `copies`: how often the mix takes each document, 0 to max_copies.

    `sources` is an array column, `size` a count of words; quotas names the words each source
    should get. A document in several sources counts for one of them in each copy. Sources
    without a quota get nothing. Each pattern's words come within one document of its flow.
    The seeded order depends on id, size and seed only, so reruns agree; rows equal in all of
    them are interchangeable.
    """
    spark = docs.sparkSession

    def pattern(column: str) -> Column:
        return F.to_json(F.array_sort(F.array_distinct(F.col(column))))

    slim = stored(docs.select(F.col(sources).alias("sources"), F.col(size).alias("size"),
                              F.col(id_col).alias("id"))
                  .withColumn("pattern", pattern("sources")), "sizes")
    found = (slim.groupBy("pattern").agg(F.first("sources").alias("sources"),
                                         F.sum("size").alias("words"))
             .orderBy("pattern").limit(MAX_PATTERNS + 1).collect())
    if len(found) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} combinations of sources")
    words = [row.words or 0 for row in found]
    taken = route_words(words, [row.sources or [] for row in found], quotas, max_copies)
    plan = spark.createDataFrame(
        [(row.pattern, *(divmod(t, w) if w else (0, 0))) for row, t, w in zip(found, taken, words)],
        "pattern string, full long, part long")

    place = F.xxhash64(F.lit(seed), F.col("id"), F.col("size"))
    digits = {"high": F.pmod(F.shiftright(place, 8), F.lit(256)), "low": F.pmod(place, F.lit(256))}
    edges = F.broadcast(plan)
    rows = slim.withColumns(digits).join(edges, "pattern")
    high = _edge_of_part(rows, "high", "part")
    inside = rows.join(F.broadcast(high), "pattern").filter(F.col("high") == F.col("high_edge"))
    low = _edge_of_part(inside, "low", "high_rest")
    edges = stored(plan.join(high, "pattern", "left").join(low, "pattern", "left"), "mix-plan")

    marks = {f"_{c}": c for c in edges.columns}
    dealt = (docs.withColumn("_pattern", pattern(sources))
             .join(F.broadcast(edges.select(*[F.col(c).alias(m) for m, c in marks.items()
                                              if c != "pattern"],
                                            F.col("pattern").alias("_p"))),
                   F.col("_pattern").eqNullSafe(F.col("_p")), "left"))
    place = F.xxhash64(F.lit(seed), F.col(id_col), F.col(size))
    high_at, low_at = F.pmod(F.shiftright(place, 8), F.lit(256)), F.pmod(place, F.lit(256))
    on_edge = F.coalesce((high_at == F.col("_high_edge")) & (low_at == F.col("_low_edge")),
                         F.lit(False))
    within = F.coalesce((high_at < F.col("_high_edge")) | (
        (high_at == F.col("_high_edge")) & (low_at < F.col("_low_edge"))), F.lit(False))
    full = F.coalesce("_full", F.lit(0))
    settled = dealt.filter(~on_edge).withColumn("copies", full + within.cast("long"))
    order = Window.partitionBy("_pattern").orderBy(place, id_col, size)
    before = F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, -1))
    fits = F.coalesce(before, F.lit(0)) + F.col(size) / 2 <= F.col("_low_rest")
    last = dealt.filter(on_edge).withColumn("copies", full + fits.cast("long"))
    return settled.unionByName(last).drop("_pattern", "_p", *marks)


def source_targets(docs: DataFrame, source: str = "source", size: str = "size") -> dict:
    """capped_targets of the words per source."""
    found = docs.groupBy(source).agg(F.sum(size)).limit(MAX_PATTERNS + 1).collect()
    if len(found) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} sources")
    return {s: n for s, n in found}


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    docs = stored(read_table(spark, folder, "documents")
                  .select("doc_id", F.array("source").alias("sources"), word_count().alias("size")),
                  "document-sizes")
    sizes = source_targets(docs.withColumn("source", F.col("sources")[0]))
    targets = capped_targets(sizes)
    known = spark.createDataFrame([(s, n, targets[s]) for s, n in sizes.items()],
                                  "source string, source_size long, target double")
    taken = mix(docs, targets).withColumn("source", F.col("sources")[0])
    return (taken.join(F.broadcast(known), taken["source"].eqNullSafe(known["source"]))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.col("copies")).alias("taken")))
