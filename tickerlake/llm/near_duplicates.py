"""Near-duplicate documents by SimHash and the generalised pigeonhole principle.

The bits of the fingerprints are dealt into partitions, correlated bits
together.  If two fingerprints differ in at most r bits, then for any integer
thresholds that sum to r - partitions + 1, some partition differs by at most
its own threshold.  The thresholds are unequal: a dynamic program picks those
that make the fewest candidates, estimated on a sample.  A threshold of -1
skips its partition.  Candidates are then verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.components import connected_components
from tickerlake.llm.hamming import hex_digits, near_links
from tickerlake.session import checkpoint_dir

#: Fingerprints on which partitions and thresholds are fitted.  They only steer
#: the cost: the links found are the same for every choice.
SAMPLE = 2048


def simhash(text: str | None, shingle_words: int) -> int:
    """Majority vote of the hashes of all word shingles, repeats included."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(n)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64)
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id`` and ``fp``, the 64-bit SimHash of the text, for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t.as_py(), shingle_words) for t in batch["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(prints)], ["id", "fp"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, fp long")


def partition_bits(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Deal 64 bits into groups of near-equal size, correlated bits together."""
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    bits -= bits.mean(axis=0)
    spread = np.sqrt((bits**2).sum(axis=0)) + 1e-9
    alike = np.abs(bits.T @ bits) / np.outer(spread, spread)
    left, groups = set(range(64)), []
    for k in range(parts):
        group = [min(left)]
        left.remove(group[0])
        while len(group) < 64 // parts + (k < 64 % parts):
            best = max(left, key=lambda b: (alike[b, group].mean(), -b))
            group.append(best)
            left.remove(best)
        groups.append(sorted(group))
    return groups


def allocate_thresholds(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Cheapest thresholds, one for each partition, with the given sum.

    ``costs[i][t + 1]`` is the cost of threshold ``t`` (from -1) in partition i.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for row in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for done, (cost, chosen) in best.items():
            for t, more in enumerate(row, -1):
                step[done + t] = min(step.get(done + t, (float("inf"), [])), (cost + more, [*chosen, t]))
        best = step
    return best[total]


def probe_masks(sample: np.ndarray, count: int, radius: int) -> list[int]:
    """Bit masks of the hash tables that find every pair within ``radius``.

    A partition with threshold t gets a table for every way to leave out t of
    its bits.  The cost of a table is a row for each fingerprint plus the
    candidate pairs that the sample leads one to expect.
    """
    differ = sample[:, None] ^ sample[None, :]
    pairs = differ[np.triu_indices(len(sample), 1)]
    plans = []
    for parts in range(1, radius + 3):
        groups = partition_bits(sample, parts)
        costs = []
        for group in groups:
            apart = np.bitwise_count(pairs & np.uint64(sum(1 << b for b in group)))
            near = [(np.count_nonzero(apart <= t) + 1e-3) / max(len(pairs), 1) for t in range(radius + 1)]
            costs.append([0.0] + [count * comb(len(group), t) + near[t] * count * count / 2 for t in range(radius + 1)])
        cost, thresholds = allocate_thresholds(costs, radius - parts + 1)
        plans.append((cost, [sum(1 << b for b in group if b not in out) for group, t in zip(groups, thresholds, strict=True) if t >= 0 for out in combinations(group, t)]))
    return min(plans)[1]


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """``id_col``, ``fingerprint`` and ``component_id`` of every row.

    Texts are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id reachable over links, the row's
    own included.  A text without words, or NULL, has fingerprint zero and is
    linked like any other.  Repeated rows keep their rows; a row with a NULL id
    takes part but never names a component that has another id.  Other columns
    are ignored, and an empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    rows = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    first = rows.groupBy("fp").agg(F.min("id").alias("first"))
    prints = first.select("fp")
    count = prints.count()
    some = prints.orderBy(F.xxhash64("fp")).limit(SAMPLE).collect()
    sample = np.array([r.fp for r in some], np.int64).view(np.uint64)
    links = near_links(prints, probe_masks(sample, count, max_bits), max_bits)
    member = connected_components(links).withColumnRenamed("node", "fp")
    named = first.join(member, "fp", "left").select("fp", "first", F.coalesce("component", "fp").alias("component"))
    roots = named.groupBy("component").agg(F.min("first").alias("component_id"))
    assigned = named.join(roots, "component").select("fp", "component_id")
    return rows.join(assigned, "fp").select(F.col("id").alias(id_col), hex_digits(F.col("fp")).alias("fingerprint"), "component_id")
