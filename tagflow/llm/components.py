"""Connected components of a link table, within one task and across a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from tagflow.llm.tables import stored


def smallest_reachable(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of the nodes 0..size-1 the smallest node it reaches by the links a[i]-b[i]."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        lower = label.copy()
        for end in (a, b):
            np.minimum.at(lower, end, low)
            np.minimum.at(lower, label[end], low)
        lower = lower[lower]
        if np.array_equal(lower, label):
            return label
        label = lower


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node, for links in columns a and b (BIGINT).

    Returns (node, component) for every node that is not itself the smallest of its component;
    links with a NULL end or from a node to itself are ignored. Every round hangs each node's
    larger neighbours, then its smaller ones, below the smallest node it knows, until all
    components are stars. The minimum per node is combined before the shuffle and joined back,
    so that a node with very many links is a skewed join, which Spark splits. Each round is
    written to shared storage.
    """
    edges = stored(links.filter(F.col("a") != F.col("b"))
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = (both.join(low, "a").filter(F.col("b") > F.col("a"))
                  .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (larger.join(low, "a").filter(F.col("b") != F.col("low"))
                   .select(F.col("b").alias("a"), F.col("low").alias("b")))
        edges = stored(smaller.union(low).distinct(), "links")
        was, state = state, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == was:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
