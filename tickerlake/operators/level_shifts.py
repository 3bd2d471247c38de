"""Lasting changes in the level of a source's counts."""

from __future__ import annotations

from bisect import insort

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fewest rows of a run, so that an outlier never is one.
LEAST_ROWS = 4


def _middle(ordered: list[int]) -> tuple[int, int]:
    return ordered[(len(ordered) - 1) // 2], ordered[len(ordered) // 2]


def run_starts(counts: list[int], least: int = LEAST_ROWS) -> list[int]:
    """Start of each run in the division of least total cost.

    A run costs the distances of its counts from their median, plus three times the
    median of all counts.  Of equal totals the fewest runs win, then the earliest
    starts.  Totals are doubled, which keeps them whole.
    """
    n = len(counts)
    if n < 2 * least:
        return [0]
    price = 3 * sum(_middle(sorted(counts)))
    # Best division of the counts from i on: total, number of runs, start of the next run.
    best: list[tuple[int, int, int] | None] = [None] * n + [(0, 0, n)]
    for i in range(n - least, -1, -1):
        ordered: list[int] = []
        spread = 0
        for end in range(i, n):
            if ordered:
                low, high = _middle(ordered)
                spread += max(low - counts[end], counts[end] - high, 0)
            insort(ordered, counts[end])
            after = best[end + 1]
            if end + 1 - i >= least and after is not None:
                option = (2 * spread + price + after[0], 1 + after[1], end + 1)
                best[i] = option if best[i] is None else min(best[i], option)
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = best[at][2]
    return starts


def level_shifts(metrics: DataFrame) -> DataFrame:
    """Runs of each source's counts, with first and last day, size and median.

    Reruns are collapsed to the largest count of the source and day; rows without a
    day or count are left out.  A source has a couple of rows a week, so each is
    handled by one task.
    """
    counts = metrics.where("data_referencia is not null and volumetria_registros is not null")
    counts = counts.groupBy("fonte", "data_referencia").agg(F.max("volumetria_registros").alias("n"))

    def runs(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("data_referencia")
        days, values = list(rows["data_referencia"]), [int(v) for v in rows["n"]]
        starts = run_starts(values)
        found = []
        for a, b in zip(starts, [*starts[1:], len(values)], strict=True):
            found.append((rows["fonte"].iloc[0], days[a], days[b - 1], b - a, sum(_middle(sorted(values[a:b]))) / 2))
        return pd.DataFrame(found, columns=["fonte", "first_day", "last_day", "n_rows", "level"])

    return counts.groupBy("fonte").applyInPandas(runs, "fonte string, first_day date, last_day date, n_rows bigint, level double")
