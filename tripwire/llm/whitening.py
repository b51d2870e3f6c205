"""Whitened embeddings: principal components with unit variance, fit on distinct vectors.

Components of a vector are rounded down to whole numbers, so equal vectors are
found exactly.  Equal vectors are grouped, and each group enters the covariance
once, weighted by one or by its number of copies.  Sums are exact; the covariance
is a weighted product of centred vectors, added up over tasks.  Each distinct
vector is whitened once, and the result is joined back to all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.llm.storage import BROADCAST_ROWS, saved
from tripwire.llm.vectors import finite

#: Copies of one vector that are joined in one task; commoner vectors are dealt to several.
TOGETHER = 50_000
#: Components whose variance is below this share of the largest count as constant and are left out.
CONSTANT = 1e-12
_LONGEST = float(2 ** 63)


def _by_width(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray]]:
    """The rows of each length of vector, that length, and the vectors as rows of a matrix."""
    for batch in batches:
        sizes = np.diff(batch.column(column).offsets.to_numpy())
        for width in np.unique(sizes):
            part = batch.filter(pa.array(sizes == width))
            yield part, int(width), part.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _added(rows: DataFrame, column: str, make: Callable[[int, np.ndarray, np.ndarray], np.ndarray], kind: str) -> dict[int, np.ndarray]:
    """Sums of the matrices that ``make(width, vectors, weights)`` gives for parts of the rows, by length of vector.

    Tasks send one matrix each, and its lines are added up in Spark, so the driver gets
    one matrix per length of vector.
    """
    number = np.int64 if kind == "long" else np.float64

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for part, width, x in _by_width(batches, column):
            sums[width] = sums.get(width, 0) + make(width, x, part.column("weight").to_numpy())
        for width, matrix in sums.items():
            for line, values in enumerate(matrix):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([width] * len(values), pa.int32()), pa.array([line] * len(values), pa.int32()),
                     pa.array(np.arange(len(values)), pa.int32()), pa.array(values.astype(number))], names=["width", "line", "place", "value"])

    parts = rows.select(column, "weight").mapInArrow(run, f"width int, line int, place int, value {kind}")
    got = parts.groupBy("width", "line", "place").agg(F.sum("value").alias("value")).toPandas()
    found = {}
    for width, own in got.groupby("width"):
        matrix = np.zeros((own.line.max() + 1, own.place.max() + 1), number)
        matrix[own.line, own.place] = own.value
        found[int(width)] = matrix
    return found


def _squares(n: int, x: np.ndarray, total: np.ndarray) -> list[int | None]:
    """The exact sum of (n * x - total) ** 2 of each row; null where it is beyond 64 bits."""
    about = ((n * x.astype(np.float64) - total) ** 2).sum(1)
    if about.max(initial=0) < _LONGEST / 2:
        return ((n * x - total) ** 2).sum(1).tolist()
    exact = [sum((n * int(c) - int(t)) ** 2 for c, t in zip(row, total)) for row in x]
    return [value if value < _LONGEST else None for value in exact]


def whitened(vectors: DataFrame, components: int = 4, scale: int = 256, by_copies: bool = False) -> DataFrame:
    """The first ``components`` whitened components of ``vectors(vec_id, embedding)``, one row each.

    Components c of a vector count as x = floor(scale * c).  The covariance is taken over the
    distinct x, each weighted by its number of rows if ``by_copies``, else by one; ``n`` is
    the sum of the weights.  ``component`` counts from 1 by falling variance.  ``whitened`` is the
    centred x projected on the component, over its standard deviation; ``explained`` is
    the component's share of the variance.  ``deviation`` is the sum of (n * x - S) ** 2 over the
    dimensions, S being the weighted sums, exact, and null if beyond 64 bits.
    ``identity_error`` is the largest difference between the covariance of the whitened vectors and the identity.

    Null and empty vectors and those with a null or non-finite component are dropped.
    Vectors of each length are whitened on their own.  Components without variance are
    left out, so a single distinct vector gives no rows.  Repeated rows and rows without a vec_id are kept.
    """
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale))
    # Two hashes of different seeds stand for a vector in the join.
    rows = vectors.select("vec_id", "embedding").where(finite("embedding")).select("vec_id", whole.alias("x")).select(
        "vec_id", "x", F.xxhash64("x").alias("key"), F.xxhash64(F.lit(1), "x").alias("key2"))
    weight = F.col("copies") if by_copies else F.lit(1).cast("long")
    distinct = saved(rows.groupBy("key", "key2", "x").agg(F.count("*").alias("copies")).withColumn("weight", weight), "distinct-vectors")

    sums = _added(distinct, "x", lambda width, x, w: np.vstack([w @ x, np.full(width, w.sum())]), "long")
    counts = {width: int(found[1, 0]) for width, found in sums.items()}
    totals = {width: found[0] for width, found in sums.items()}

    def centred(width: int, x: np.ndarray) -> np.ndarray:
        return x - totals[width] / counts[width]

    def product(width: int, x: np.ndarray, w: np.ndarray) -> np.ndarray:
        x = centred(width, x)
        return (x * w[:, None]).T @ x

    models = {}
    for width, found in _added(distinct, "x", product, "double").items():
        values, directions = np.linalg.eigh((found + found.T) / 2 / counts[width])
        order = np.argsort(-values)[:components]
        order = order[values[order] > CONSTANT * max(values.max(), 0)]
        models[width] = directions[:, order] / np.sqrt(values[order]), values[order] / values.sum()

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, width, x in _by_width(batches, "x"):
            project, share = models[width]
            made = centred(width, x) @ project
            listed = lambda rows: pa.array(list(rows), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), part.column("key2"), part.column("copies"), part.column("weight"), pa.array([width] * len(x), pa.int32()),
                 pa.array(_squares(counts[width], x, totals[width]), pa.int64()), listed(made), listed(np.tile(share, (len(x), 1)))],
                names=["key", "key2", "copies", "weight", "width", "deviation", "made", "share"])

    made = saved(distinct.mapInArrow(whiten, "key long, key2 long, copies long, weight long, width int, deviation long, "
                                             "made array<double>, share array<double>"), "whitened-vectors")
    errors = [(width, counts[width], _identity_error(made.where(F.col("width") == width), counts[width])) for width in counts]
    facts = vectors.sparkSession.createDataFrame(errors, "width int, n long, identity_error double")
    found = _joined(rows.drop("x"), made.drop("weight")).join(F.broadcast(facts), "width")
    return found.select("vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("made", "share")).alias("place", "c")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", F.col("c.made").alias("whitened"),
        F.col("c.share").alias("explained"), "identity_error")


def _identity_error(made: DataFrame, n: int) -> float:
    """Largest entry of the whitened vectors' covariance minus the identity (0 without components)."""
    def moments(_width: int, z: np.ndarray, w: np.ndarray) -> np.ndarray:
        return np.vstack([(z * w[:, None]).T @ z, w @ z])

    found = _added(made.where("size(made) > 0"), "made", moments, "double")
    if not found:
        return 0.0
    (both,) = found.values()
    mean = both[-1] / n
    return float(np.abs(both[:-1] / n - np.outer(mean, mean) - np.eye(len(mean))).max())


def _joined(rows: DataFrame, made: DataFrame) -> DataFrame:
    """Rows with what was made of their vector; rows of very common vectors are dealt to several tasks."""
    common = made.where(F.col("copies") > TOGETHER).select("key", "key2", F.ceil(F.col("copies") / TOGETHER).cast("int").alias("parts"))
    common = saved(common, "common-vectors")
    side = F.broadcast(common) if common.count() <= BROADCAST_ROWS else common
    part = F.pmod(F.xxhash64("vec_id", F.lit("part")), F.coalesce("parts", F.lit(1))).cast("int")
    rows = rows.join(side, ["key", "key2"], "left").withColumn("part", part).drop("parts")
    parts = F.greatest(F.lit(1), F.when(F.col("copies") > TOGETHER, F.ceil(F.col("copies") / TOGETHER)).otherwise(1)).cast("int")
    made = made.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return rows.join(made, ["key", "key2", "part"])
