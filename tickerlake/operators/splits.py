"""Daily quotes made continuous over share splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Shares that one share becomes in a usual split, or the other way round.
RATIOS = (2, 3, 4, 5, 10)


def adjust_for_splits(quotes: DataFrame, tolerance: float = 0.1, most_days: int = 7) -> DataFrame:
    """Quotes with prices and volume restated in today's shares, and the ``factor`` used.

    A step between two trading days of a symbol is a split by n if the earlier
    close is n times the later one, within ``tolerance``, and a reverse split if it is
    the n-th part.  Steps over a gap of more than ``most_days`` are no splits.  Prices
    are multiplied by the factors of all later splits, volume is divided by them.

    ``quotes`` has one row per ``symbol`` and ``data_referencia``, neither needs to be
    complete, with a close above 0.  The newest row of a symbol has factor 1.
    """
    # Newest first: the factor of a row is then a running product over the rows before it.
    newest_first = Window.partitionBy("symbol").orderBy(F.desc("data_referencia"))
    ratio = F.lead("close").over(newest_first) / F.col("close")
    near = F.date_diff("data_referencia", F.lead("data_referencia").over(newest_first)) <= most_days
    step = F.lit(1.0)
    for n in RATIOS:
        low, high = n * (1 - tolerance), n * (1 + tolerance)
        step = F.when(near & F.col("ratio").between(low, high), 1 / n).when(near & (1 / F.col("ratio")).between(low, high), float(n)).otherwise(step)
    stepped = quotes.withColumn("ratio", ratio).withColumn("step", step)
    later = F.product("step").over(newest_first.rowsBetween(Window.unboundedPreceding, -1))
    factored = stepped.withColumn("factor", F.coalesce(later, F.lit(1.0)))
    prices = [(F.col(c) * F.col("factor")).alias(c) for c in ("open", "high", "low", "close")]
    return factored.select("symbol", "data_referencia", *prices, (F.col("volume") / F.col("factor")).alias("volume"), "factor")
