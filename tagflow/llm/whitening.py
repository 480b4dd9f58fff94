"""Whitening of embeddings: their leading principal components, each scaled to variance one.

The covariance matrix is added up by Spark; its size depends on the length of the vectors alone.
Its leading eigenvalues are found by slicing the spectrum. Factoring the matrix less a shift as
L D L' tells how many eigenvalues lie above the shift: as many as D has positive ones. Such counts
close in on each eigenvalue until it is alone in its interval. Rayleigh quotient iteration then
converges on it, and since its interval holds no other, the counts prove which number it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tagflow.llm.tables import read_table

COMPONENTS = 8
STEPS = 1024
OFFSET = 100_000
#: Fixed-point entries are held within these bounds, in which doubles still tell integers apart.
LARGEST = 2.0 ** 52
PIVOT = (1 + 17 ** 0.5) / 8


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed the shift, from the signs of D in L D L'.

    Pivots are single entries or, where the diagonal is too small, two rows at once; the latter
    always stand for one positive and one negative eigenvalue.
    """
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        column = np.abs(rest[1:, 0])
        far = column.argmax() + 1 if len(column) else 0
        most = column[far - 1] if far else 0.0
        swap, pair = 0, False
        if abs(rest[0, 0]) < PIVOT * most:
            row = np.abs(rest[far])
            row[far] = 0
            if abs(rest[0, 0]) * row.max() < PIVOT * most ** 2:
                pair = abs(rest[far, far]) < PIVOT * row.max()
                swap = far
        if pair:
            order = np.r_[0, swap, np.delete(np.arange(1, len(rest)), swap - 1)]
            rest = rest[np.ix_(order, order)]
            above += 1
            rest = rest[2:, 2:] - rest[2:, :2] @ np.linalg.solve(rest[:2, :2], rest[:2, 2:])
            continue
        if swap:
            rest[[0, swap]] = rest[[swap, 0]]
            rest[:, [0, swap]] = rest[:, [swap, 0]]
        pivot = rest[0, 0]
        above += bool(pivot > 0)
        column = rest[1:, 0]
        rest = rest[1:, 1:] - (np.outer(column, column / pivot) if pivot else 0.0)
    return above


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix, falling, and unit eigenvectors in columns.

    Eigenvalues that are zero but for rounding are left out. Equal eigenvalues get vectors at right
    angles. The largest entry of a vector is positive.
    """
    size, total = len(matrix), float(np.trace(matrix))
    if not total > 0:
        return np.zeros(0), np.zeros((size, 0))
    matrix = matrix / total
    nothing = 4 * size * np.finfo(float).eps
    counts = {nothing: eigenvalues_above(matrix, nothing), 1.0 + nothing: 0}
    values, vectors = [], np.zeros((size, 0))
    start = np.random.default_rng(1).normal(size=size)
    for number in range(1, min(most, counts[nothing]) + 1):
        while True:
            low = max(x for x, above in counts.items() if above >= number)
            high = min(x for x, above in counts.items() if above < number)
            alone = counts[low] == number and counts[high] == number - 1
            tied = high - low <= nothing
            if alone or tied:
                found = _rayleigh(matrix, (low + high) / 2, start, vectors)
                if tied or found is not None and low < found[0] <= high:
                    break
            middle = (low + high) / 2
            counts[middle] = eigenvalues_above(matrix, middle)
        values.append(found[0] * total)
        vectors = np.column_stack([vectors, found[1]])
    return np.array(values), vectors


def _rayleigh(matrix: np.ndarray, shift: float, start: np.ndarray,
              others: np.ndarray) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from the shift, at right angles to vectors found before."""
    vector, value, exact = start, shift, np.finfo(float).eps
    for turn in range(50):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            shift += exact
            continue
        vector = vector / np.abs(vector).max()
        for _ in range(2):
            vector = vector - others @ (others.T @ vector)
            vector = vector / np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        residual = np.linalg.norm(matrix @ vector - value * vector)
        if turn > 1:  # the first turns pull towards the eigenvalue nearest to the given shift
            if abs(value - shift) <= 2 * exact and residual <= 8 * len(matrix) * exact:
                break
            shift = value
    return value, vector * np.sign(vector[np.abs(vector).argmax()])


def fixed_point(vector: str, steps: int = STEPS, offset: int = OFFSET) -> Column:
    """Entries of a vector column as integers, floor(steps * entry) + offset."""
    def integer(entry: Column) -> Column:
        scaled = F.least(F.lit(LARGEST), F.greatest(F.lit(-LARGEST), entry.cast("double") * steps))
        return F.floor(scaled) + offset
    return F.transform(vector, integer)


@dataclass(frozen=True)
class Whitening:
    """What n vectors with sums `sums` (exact) have in common."""

    n: int
    sums: list[int]
    fill: int
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Rows less the whole part of the mean, exact, and the rest of the mean times n."""
        width = len(self.sums)
        sizes = np.diff(vectors.offsets)
        rows = np.full((len(vectors), width), self.fill, dtype=np.int64)
        rows[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
        whole = np.array([s // self.n for s in self.sums], dtype=np.int64)
        return rows - whole, np.array([s % self.n for s in self.sums], dtype=np.int64)

    def whitened(self, rows: np.ndarray, rest: np.ndarray) -> np.ndarray:
        """Components of centred rows, scaled to variance one."""
        return (rows - rest / self.n) @ self.vectors / np.sqrt(self.values)

    def deviations(self, rows: np.ndarray, rest: np.ndarray) -> list[int]:
        """Exact sum over dimensions of (n * x - sum) ** 2 for each row."""
        if len(rows) and float(np.abs(rows).max()) * max(self.n, np.abs(rows).max()) * len(
                rest) >= 2.0 ** 62:
            rows, rest = rows.astype(object), rest.astype(object)
        squares, mixed = (rows * rows).sum(axis=1).tolist(), (rows @ rest).tolist()
        last = sum(int(r) ** 2 for r in rest)
        return [self.n ** 2 * a - 2 * self.n * b + last for a, b in zip(squares, mixed)]


def fit_whitening(rows: DataFrame, vector_col: str = "vector", components: int = COMPONENTS,
                  fill: int = 0) -> Whitening | None:
    """Learn the leading components of all vectors of whole numbers; None if there are no vectors.

    Entries that a shorter vector lacks at its end count as `fill`. The covariance is that of all
    rows, with divisor n, and the means are taken off before anything is multiplied.
    """
    found = (rows.select(F.posexplode_outer(vector_col).alias("at", "x")).groupBy("at")
             .agg(F.sum(F.col("x").cast("decimal(20,0)")), F.count("*")).collect())
    found = {at: (int(s or 0), times) for at, s, times in found}
    n = sum(found[at][1] for at in (None, 0) if at in found)  # an empty vector has no position
    if not n:
        return None
    found.pop(None, None)
    sums = [found[at][0] + fill * (n - found[at][1]) for at in range(len(found))]
    nothing = np.zeros(0)
    blank = Whitening(n, sums, fill, nothing, np.zeros((len(sums), 0)), nothing, 0.0)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(sums), len(sums)))
        for batch in batches:
            x, rest = blank.centred(batch.column(0))
            x = x - rest / n
            total += x.T @ x
        yield pa.record_batch([pa.array(range(len(total)), pa.int32()),
                               pa.array(list(total), pa.list_(pa.float64()))], ["at", "row"])

    partial = rows.select(vector_col).mapInArrow(products, "at int, row array<double>")
    entries = (partial.select("at", F.posexplode("row").alias("to", "x")).groupBy("at", "to")
               .agg(F.sum("x").alias("x")).toPandas())
    matrix = np.zeros((len(sums), len(sums)))
    matrix[entries["at"], entries["to"]] = entries["x"] / n
    values, vectors = leading_eigenpairs((matrix + matrix.T) / 2, components)
    scaled = vectors / np.sqrt(values)
    error = np.abs(scaled.T @ matrix @ scaled - np.eye(len(values))).max(initial=0.0)
    return Whitening(n, sums, fill, values, vectors, values / max(np.trace(matrix), 1e-300),
                     float(error))


def whiten(rows: DataFrame, model: Whitening, id_col: str = "vec_id",
           vector_col: str = "vector") -> DataFrame:
    """Whitened components of each row, with its exact distance from the mean.

    Returns the id, deviation (decimal, the sum over dimensions of (n * x - sum) ** 2; NULL beyond
    38 digits) and whitened (array<double>, one entry for each component of the model).
    """
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, rest = model.centred(batch.column(1))
            far = [Decimal(d) if d < 10 ** 38 else None for d in model.deviations(x, rest)]
            white = model.whitened(x, rest)
            offsets = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
            yield pa.record_batch(
                [batch.column(0), pa.array(far, pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(offsets, white.ravel())], [id_col, "deviation", "whitened"])

    id_type = rows.schema[id_col].dataType.simpleString()
    return rows.select(id_col, vector_col).mapInArrow(
        project, f"`{id_col}` {id_type}, deviation decimal(38,0), whitened array<double>")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The leading whitened components of every usable row of the embeddings table.

    Vectors that are NULL or hold NULL, NaN or infinite entries are left out. One row for each
    vector and component; components without variance don't exist. `deviation` is NULL where it
    exceeds a BIGINT.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    rows = (read_table(spark, folder, "embeddings").filter(usable)
            .select("vec_id", fixed_point("embedding").alias("vector")))
    model = fit_whitening(rows, fill=OFFSET)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, "
                                     "whitened double, explained double, identity_error double")
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return (whiten(rows, model)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"),
                    F.lit(model.n).cast("long").alias("n"),
                    F.col("deviation").try_cast("long").alias("deviation"), "whitened",
                    F.get(explained, F.col("at")).alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))
