"""Whitening: embeddings projected on the directions in which they vary most.

Entries are counted in small steps, so sums and products over all vectors are
whole numbers: the covariance is exact and does not depend on how the rows are
spread.  Only sums by dimension and by pair of dimensions reach the driver, where the
leading eigenvectors are found; they go out to all tasks to project the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.eigen import leading_eigen
from tickerlake.llm.vectors import usable, whole_numbers

#: Directions that vary less than this part of the first one are left out:
#: their projections would be rounding errors.
LEAST_VARIANCE = 1e-11


def totals(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> list:
    """Sums over all rows of what ``measure`` gives for a batch.

    Every task sends one row for each number, which Spark adds up as ``kind``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, object)
        for batch in batches:
            longer, shorter = sorted([total, measure(batch).astype(object)], key=len, reverse=True)
            longer[: len(shorter)] += shorter
            total = longer
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(map(str, total)), pa.string())], ["cell", "value"])

    added = rows.mapInArrow(run, "cell int, value string").groupBy("cell").agg(F.sum(F.col("value").cast(kind)).alias("value"))
    return [r.value for r in added.orderBy("cell").collect()]


def exact_gram(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` without rounding: in doubles as long as these hold all sums."""
    x = x.astype(np.float64 if len(x) * float(np.abs(x).max(initial=0)) ** 2 < 2**53 else object)
    return (x.T @ x).astype(object)


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 8, scale: int = 1024, offset: int = 0) -> DataFrame:
    """One row for each vector and component: ``id_col``, ``component``, ``n``,
    ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    An entry c counts as ``x = floor(scale * c) + offset``.  Components are the unit
    eigenvectors of the covariance of x, numbered from 1 by falling eigenvalue;
    ``whitened`` is the centred x projected on one, over the root of its eigenvalue.
    ``n`` is the number of vectors, and ``deviation`` the exact sum over
    dimensions of ``(n * x - sum of x) ** 2``.  ``explained`` is the
    component's part of all variance, and ``identity_error`` how far the
    covariance of the results is from the identity at most.

    Vectors that are NULL or hold a NULL, NaN or infinite entry are left out;
    shorter ones count as ending in zeros.  Repeated rows and NULL ids count like
    others, extra columns are ignored.  There are fewer components where the
    vectors vary in fewer directions, and no rows where all are equal or none is left.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")).where(usable(F.col("v")))

    def counted(batch: pa.RecordBatch, width: int = 0) -> np.ndarray:
        return whole_numbers(batch["v"], scale, width)

    def sums(batch: pa.RecordBatch) -> np.ndarray:
        return np.append(batch.num_rows, counted(batch).sum(axis=0))

    n, *total = map(int, totals(rows, sums, "decimal(38,0)") or [0])
    # The mean is this whole number and a rest below one, kept as sums of n entries.
    centre = np.array([s // n for s in total], np.int64)
    rest = [s % n for s in total]
    dims = len(total)
    upper = np.triu_indices(dims)

    def products(batch: pa.RecordBatch) -> np.ndarray:
        return exact_gram(counted(batch, dims) - centre)[upper]

    covariance = np.zeros((dims, dims))
    for i, j, p in zip(*upper, totals(rows, products, "decimal(38,0)") if dims else [], strict=True):
        covariance[i, j] = covariance[j, i] = (n * int(p) - rest[i] * rest[j]) / n**2
    values, directions = leading_eigen(covariance, components)
    keep = values > LEAST_VARIANCE * values.max(initial=0)
    values, directions = values[keep], directions[:, keep]
    model = vectors.sparkSession.sparkContext.broadcast((centre, rest, directions / np.sqrt(values)))

    def project(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        centre, rest, onto = model.value
        x = counted(batch, dims) - centre
        return x, (x - np.array(rest, float) / n) @ onto

    def spread(batch: pa.RecordBatch) -> np.ndarray:
        w = project(batch)[1]
        return np.concatenate([w.sum(axis=0), (w.T @ w).ravel()])

    k = len(values)
    error = 0.0
    if k:
        found = np.array(totals(rows, spread, "double")) / n
        error = float(np.abs(found[k:].reshape(k, k) - np.outer(found[:k], found[:k]) - np.eye(k)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, whitened = project(batch)
            if dims * float(np.abs(x).max(initial=0)) * max(np.abs(x).max(initial=0), n) >= 2**63:
                x = x.astype(object)
            # (n * x - rest) ** 2, multiplied out so that few numbers outgrow 64 bits.
            squares, mixed = (x * x).sum(axis=1).astype(object), (x * np.array(rest, x.dtype)).sum(axis=1).astype(object)
            deviation = squares * n**2 - mixed * 2 * n + sum(r * r for r in rest)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(whitened) + 1, dtype=np.int32) * k), whitened.ravel())
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(list(map(str, deviation)), pa.string()), lists], ["id", "deviation", "w"])

    projected = rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, deviation string, w array<double>")
    shares = F.array(*[F.lit(float(v / np.trace(covariance))) for v in values]).cast("array<double>")
    return projected.select("id", F.col("deviation").cast("decimal(38,0)").alias("deviation"), F.posexplode("w").alias("k", "whitened")).select(
        F.col("id").alias(id_col),
        (F.col("k") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("k")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
