"""Hard negatives: rows of other labels that score nearly as high as a positive.

Scores are inner products of whole numbers, so they are exact and ties are real.
Anchors and candidates meet in blocks of bounded size, each pair of blocks in
one group; a block product is Strassen's recursion with seven half-size
products instead of eight.  From every block only the best few rows of each
anchor go on, and those of all blocks merge into the final ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.vectors import usable, whole_numbers
from tickerlake.session import checkpoint_dir

#: Rows of a block at most, for anchors and for candidates.
BLOCK = 131_072
#: Scores held at once within a block.
TILE_ROWS, TILE_COLUMNS = 512, 8192
#: Products with a side of this length or less are not split further.
LEAF = 16
#: Takes the place of scores that don't count; no real score is as low.
NONE = np.int64(-(2**62))


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for 64-bit integers; exact if the result fits.

    Sides of odd length are padded with zeros.
    """
    if min(*a.shape, b.shape[1]) <= LEAF:
        return a @ b
    rows, columns = len(a), b.shape[1]
    a, b = (np.pad(x, [(0, n % 2) for n in x.shape]) if any(n % 2 for n in x.shape) else x for x in (a, b))
    i, j, k = len(a) // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :k], b[:j, k:], b[j:, :k], b[j:, k:]
    m1 = strassen(a11 + a22, b11 + b22)
    m2 = strassen(a21 + a22, b11)
    m3 = strassen(a11, b12 - b22)
    m4 = strassen(a22, b21 - b11)
    m5 = strassen(a11 + a12, b22)
    m6 = strassen(a21 - a11, b11 + b12)
    m7 = strassen(a12 - a22, b21 + b22)
    out = np.empty((2 * i, 2 * k), np.int64)
    out[:i, :k], out[:i, k:] = m1 + m4 - m5 + m7, m3 + m5
    out[i:, :k], out[i:, k:] = m2 + m4, m1 - m2 + m3 + m6
    return out[:rows, :columns]


def merge(scores: np.ndarray, ids: np.ndarray, more_scores: np.ndarray, more_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best entries of two heaps along the last axis, as many as the first holds.

    Higher scores come first, smaller ids among equal ones.
    """
    both, names = np.concatenate([scores, more_scores], axis=-1), np.concatenate([ids, more_ids], axis=-1)
    best = np.lexsort((names, -both), axis=-1)[..., : scores.shape[-1]]
    return np.take_along_axis(both, best, -1), np.take_along_axis(names, best, -1)


def window_heaps(scores: np.ndarray, ids: np.ndarray, highest: np.ndarray, lowest: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row and window, the first ``size`` columns whose score lies in it.

    ``ids`` rise over the columns; ``highest`` and ``lowest`` hold the windows'
    bounds, a row for each row of ``scores``.
    """
    order = np.argsort(-scores, axis=1, kind="stable")
    falling = np.take_along_axis(scores, order, 1)
    start = np.stack([np.searchsorted(-row, -top) for row, top in zip(falling, highest, strict=True)])
    place = start[:, :, None] + np.arange(size)
    inside = np.minimum(place, scores.shape[1] - 1)
    rows = np.arange(len(scores))[:, None, None]
    found = falling[rows, inside]
    found = np.where((place < scores.shape[1]) & (found >= lowest[:, :, None]), found, NONE)
    return found, ids[order[rows, inside]]


class Block:
    """Ids, labels and whole-number vectors of a group's rows, by rising id."""

    def __init__(self, rows: pa.Table, scale: int, width: int) -> None:
        rows = rows.combine_chunks()
        self.rows, self.ids, self.labels = rows, rows["id"].to_numpy(), rows["label"].to_numpy()
        self.x = whole_numbers(rows["v"].combine_chunks(), scale, width)
        order = np.argsort(self.ids, kind="stable")
        if np.any(np.diff(self.ids[order]) == 0):
            order = np.lexsort((*self.x.T[::-1], self.labels, self.ids))
            order = order[np.append(True, np.diff(self.ids[order]) > 0)]
        self.order, self.ids, self.labels, self.x = order, self.ids[order], self.labels[order], self.x[order]


def hard_negatives(
    vectors: DataFrame, anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    scale: int = 256, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90),
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    An entry c counts as ``floor(scale * c)``, and a score is the inner product with
    the anchor.  Every row where ``anchor`` holds is an anchor; its positives are
    the best ``positives`` other rows of its label.  For each of them the best
    ``negatives`` rows of other labels follow whose score is between the two parts
    of the positive's score that ``window`` gives in per cent.  Equal scores are taken by
    smaller id.

    Rows with a NULL id or label, or a vector that is NULL or holds a NULL, NaN or
    infinite entry, take no part; shorter vectors count as ending in zeros.  Of
    rows that share an id, the one with the smallest label, then vector, counts.
    Extra columns are ignored.  Scores must stay below 2**55.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("v"), F.coalesce(anchor, F.lit(False)).alias("asks")
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable(F.col("v")))
    largest = F.aggregate("v", F.lit(0.0), lambda m, c: F.greatest(m, F.abs(c).cast("double")))
    facts = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("asked"), F.max(F.size("v")).alias("width"), F.max(largest).alias("largest")).first()
    width = max(facts.width or 0, 1)
    if width * (scale * (facts.largest or 0) + 1) ** 2 >= 2**55:
        raise ValueError("the vectors are too large for exact 64-bit scores")

    # Each candidate block meets each anchor block in a group of its own.  Few
    # rows make small blocks, so that all cores have some.
    across, down = max(4 * spark.sparkContext.defaultParallelism, -(-2 * facts.n // BLOCK)), max(1, -(-2 * facts.asked // BLOCK))
    part = F.pmod(F.xxhash64("id"), F.lit(across)).cast("int")
    candidates = rows.select("id", "label", "v", part.alias("across"), F.explode(F.sequence(F.lit(0), F.lit(down - 1))).alias("down"))
    asked = rows.where("asks").groupBy("id").agg(F.min(F.struct("label", "v")).alias("s")).select("id", "s.*")

    def spread(anchors: DataFrame) -> DataFrame:
        own = F.pmod(F.xxhash64("id"), F.lit(down)).cast("int")
        return anchors.toDF(*anchors.columns).select("*", own.alias("down"), F.explode(F.sequence(F.lit(0), F.lit(across - 1))).alias("across"))

    def best_positives(anchors: pa.Table, others: pa.Table) -> pa.Table:
        a, c = Block(anchors, scale, width), Block(others, scale, width)
        scores, ids = np.full((len(a.ids), positives), NONE), np.zeros((len(a.ids), positives), np.int64)
        for label in np.intersect1d(a.labels, c.labels):
            mine, theirs = np.flatnonzero(a.labels == label), np.flatnonzero(c.labels == label)
            for i in range(0, len(mine), TILE_ROWS):
                for j in range(0, len(theirs), TILE_COLUMNS):
                    at, of = mine[i : i + TILE_ROWS], theirs[j : j + TILE_COLUMNS]
                    found = strassen(a.x[at], c.x[of].T)
                    found[a.ids[at, None] == c.ids[of]] = NONE
                    top = np.argsort(-found, axis=1, kind="stable")[:, :positives]
                    scores[at], ids[at] = merge(scores[at], ids[at], np.take_along_axis(found, top, 1), c.ids[of][top])
        row, k = np.nonzero(scores > NONE)
        return pa.table({"anchor_id": a.ids[row], "positive_id": ids[row, k], "positive_score": scores[row, k]})

    def best_negatives(anchors: pa.Table, others: pa.Table) -> pa.Table:
        a, c = Block(anchors, scale, width), Block(others, scale, width)
        wanted = [a.rows["wanted"][k].as_py() for k in a.order]
        goal = np.array([[p["positive_score"] for p in w] + [-1] * (positives - len(w)) for w in wanted], np.int64).reshape(-1, positives)
        names = np.array([[p["positive_id"] for p in w] + [0] * (positives - len(w)) for w in wanted], np.int64).reshape(-1, positives)
        # Only a positive score leaves room between its parts; -1 gives an empty window.
        lowest, highest = -(-window[0] * goal // 100), window[1] * goal // 100
        lowest[goal < 0], highest[goal < 0] = 1, 0
        shape = (len(a.ids), positives, negatives)
        scores, ids = np.full(shape, NONE), np.zeros(shape, np.int64)
        for i in range(0, len(a.ids), TILE_ROWS):
            at = slice(i, i + TILE_ROWS)
            for j in range(0, len(c.ids), TILE_COLUMNS):
                of = slice(j, j + TILE_COLUMNS)
                found = strassen(a.x[at], c.x[of].T)
                found[a.labels[at, None] == c.labels[of]] = NONE
                scores[at], ids[at] = merge(scores[at], ids[at], *window_heaps(found, c.ids[of], highest[at], lowest[at], negatives))
        row, p, k = np.nonzero(scores > NONE)
        return pa.table({"anchor_id": a.ids[row], "positive_id": names[row, p], "positive_score": goal[row, p], "negative_id": ids[row, p, k], "negative_score": scores[row, p, k]})

    def meet(anchors: DataFrame, work, schema: str) -> DataFrame:
        return spread(anchors).groupBy("down", "across").cogroup(candidates.groupBy("down", "across")).applyInArrow(work, schema)

    found = meet(asked, best_positives, "anchor_id long, positive_id long, positive_score long")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    pairs = found.withColumn("k", place).where(F.col("k") <= positives).checkpoint()
    wanted = pairs.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("wanted"))
    near = meet(asked.join(wanted, "id"), best_negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
