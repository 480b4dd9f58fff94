"""Near-duplicate embeddings by spherical k-means cells and blocked cosine products.

Every vector gets a home cell, the one whose centre is nearest by cosine. Vectors x and y with a
cosine of at least t lie at most d = sqrt(2 - 2t) apart once normalised, so y can have its home
in another cell c only if x is nearer to its own centre h than to c by at most d * |h - c|. Where
c comes after h, x is then sent to c as well, as a guest. Thus every two partners meet once with
one of them at home, and no link is lost, however good the centres are; they only decide how much
is compared.

Inside a cell, vectors are dealt into blocks and each pair of blocks is one matrix product.
Equal vectors are compared once and counted by their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, functions as F

from tagflow.llm.components import connected_components, smallest_reachable
from tagflow.llm.tables import read_table, stored

COSINE = 0.98
CELL_ROWS = 8192
MAX_CELLS = 1024
FIT_ROWS = 20_000
BLOCK = 2048


def _unit(vectors) -> np.ndarray:
    """Vectors as rows in double precision, divided by their length; short ones end in zeros."""
    width = max(map(len, vectors))
    rows = np.stack([v if len(v) == width else np.pad(v, (0, width - len(v))) for v in vectors])
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _fitted(unit: np.ndarray, width: int) -> np.ndarray:
    """Rows cut or filled with zeros to the centres' width."""
    return np.pad(unit[:, :width], ((0, 0), (0, max(0, width - unit.shape[1]))))


def cell_centres(vectors: DataFrame, cell_rows: int = CELL_ROWS) -> np.ndarray:
    """Unit centres fitted by k-means with cosine distance on at most FIT_ROWS vectors.

    Learns from vectors of the most common length, those with the smallest hash.
    """
    n, width = vectors.agg(F.count("*"), F.mode(F.size("vector"))).first()
    cells = min(MAX_CELLS, n // cell_rows + 1)
    if cells == 1:
        return np.eye(1, width or 1)
    sample = stored(vectors.filter(F.size("vector") == width)
                    .orderBy(F.xxhash64("vector"), "node").limit(FIT_ROWS)
                    .select(array_to_vector(F.col("vector").cast("array<double>"))
                            .alias("features")), "cell-sample")
    model = KMeans(k=cells, distanceMeasure="cosine", maxIter=10, seed=7).fit(sample)
    return _unit(model.clusterCenters())


def vector_links(vectors: DataFrame, cosine: float = COSINE,
                 cell_rows: int = CELL_ROWS) -> DataFrame:
    """Partners of distinct vectors (node, label, vector, copies) with a cosine of at least cosine.

    Returns rows (node, n_links, near): n_links sums over a node's rows to the number of other
    vectors linked to it, copies counted, and the pairs (node, near) connect what is linked.
    """
    centres = cell_centres(vectors, cell_rows)
    apart = np.sqrt(((centres[:, None] - centres[None]) ** 2).sum(axis=2))
    reach = np.sqrt(max(0.0, 2 - 2 * cosine)) * apart + 1e-9

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if rows.empty:
                continue
            near = _fitted(_unit(rows["vector"]), centres.shape[1]) @ centres.T
            home = near.argmax(axis=1)
            own = near[np.arange(len(near)), home]
            later = np.arange(len(centres)) >= home[:, None]
            row, cell = np.nonzero((own[:, None] - near <= reach[home]) & later)
            yield rows.iloc[row].assign(cell=cell, at_home=cell == home[row])

    placed = vectors.mapInPandas(place, vectors.schema.simpleString()[7:-1].replace(":", " ")
                                 + ", cell int, at_home boolean")
    placed = stored(placed.withColumn("length", F.size("vector")), "cells")
    cell = ["label", "length", "cell"]
    blocks = (placed.groupBy(*cell).agg(F.count("*").alias("n"))
              .select(*cell, F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    paired = (placed.join(blocks, cell).withColumn("block", block)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("low", F.least("block", "other"))
              .withColumn("high", F.greatest("block", "other")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node", ignore_index=True)
        unit, at_home = _unit(rows["vector"]), rows["at_home"].to_numpy()
        one = np.flatnonzero(rows["block"] == rows["low"])
        two = np.flatnonzero(rows["block"] == rows["high"])
        linked = unit[one] @ unit[two].T >= cosine
        linked &= at_home[one][:, None] | at_home[two]
        a, b = np.nonzero(linked)
        a, b = one[a], two[b]
        if rows["low"][0] == rows["high"][0]:
            a, b = a[a < b], b[a < b]
        node, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
        counts = (np.bincount(a, copies[b], len(node))
                  + np.bincount(b, copies[a], len(node))).astype(np.int64)
        near = node[smallest_reachable(len(node), a, b)]
        return pd.DataFrame({"node": node, "n_links": counts, "near": near})[counts > 0]

    return paired.groupBy(*cell, "low", "high").applyInPandas(
        compare, "node long, n_links long, near long")


def near_duplicate_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", cosine: float = COSINE,
                           cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links and group of every vector; only vectors of equal, non-null label and length link.

    Returns vec_id, n_links (other vectors within the cosine), component_id (smallest vec_id
    reachable over links) and kept (it is the group's representative). Vectors that are NULL or
    zero, or hold NULL, NaN or infinite components, link with nothing. Repeated rows count as
    vectors of their own.
    """
    all_rows = rows.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"),
                           F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    usable = (F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    vectors = stored(all_rows.filter(usable).groupBy("label", "vector")
                     .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")
    found = stored(vector_links(vectors, cosine, cell_rows), "vector-links")
    counts = found.groupBy("node").agg(F.sum("n_links").alias("partners"))
    near = connected_components(found.select(F.col("node").alias("a"), F.col("near").alias("b")))
    groups = (vectors.join(counts, "node", "left").join(near, "node", "left")
              .select("label", "vector", F.coalesce("component", "node").alias("group_id"),
                      (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("links")))
    component = F.coalesce("group_id", "vec_id")
    return (all_rows.join(groups, ["label", "vector"], "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), (F.col("vec_id") == component).alias("kept")))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every row of the embeddings table."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
