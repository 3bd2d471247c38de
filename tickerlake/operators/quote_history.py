"""What changed, what is missing and where prices went, over landed quotes.

Inputs are silver quote rows.  Windows run within a symbol over one row per
trading day, so the calendar bounds them however often a symbol was fetched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Market days that a compact answer of the quote source holds.
COMPACT_DAYS = 100

BAR = ("open", "high", "low", "close", "volume")


def price_trends(latest: DataFrame, n: int = 20) -> DataFrame:
    """Moving average of the close and fall from its peak, per trading day.

    ``latest`` holds one row per symbol and day; rows without a day or close are
    left out.  ``mean_close`` covers ``n`` rows and is NULL before the ``n``-th.
    """
    days = Window.partitionBy("symbol").orderBy("data_referencia")
    rows = latest.where("data_referencia is not null and close is not null").select(
        "symbol", "data_referencia", "close",
        F.when(F.row_number().over(days) >= n, F.avg("close").over(days.rowsBetween(1 - n, 0))).alias("mean_close"),
        F.max("close").over(days.rowsBetween(Window.unboundedPreceding, 0)).alias("peak_close"),
    )
    return rows.withColumn("drawdown", F.when(F.col("peak_close") != 0, F.col("close") / F.col("peak_close") - 1))


def quote_bar_history(silver: DataFrame) -> DataFrame:
    """Versions of every daily bar, with the snapshot days they were current.

    Needs ``snapshot_date`` and ``response_id`` next to the silver columns.  Of
    several bodies of one snapshot day, the largest response id counts.  All
    steps share one partitioning by symbol and trading day.
    """
    key = Window.partitionBy("symbol", "data_referencia")
    landed = key.orderBy("snapshot_date", "response_id")
    after, bar = F.lead("snapshot_date").over(landed), F.struct(*BAR)
    last = (
        silver.where("data_referencia is not null")
        .select("symbol", "data_referencia", "snapshot_date", "response_id", bar.alias("bar"), after.alias("after"))
        .where(F.col("after").isNull() | (F.col("after") != F.col("snapshot_date")))
    )
    versions = last.withColumn("before", F.lag("bar").over(landed)).where(~F.col("bar").eqNullSafe(F.col("before")))
    return versions.select(
        "symbol", "data_referencia", "bar.*",
        F.col("snapshot_date").alias("valid_from"), F.lead("snapshot_date").over(landed).alias("valid_to"),
    )


def changed_quotes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Trading days filled, lost or changed between two states of the latest quotes.

    Both states meet in one grouping, so NULL symbols match each other.  Rows
    without a day are left out.
    """
    bar, none = F.struct(*BAR), F.lit(None)
    old = before.select("symbol", "data_referencia", bar.alias("old"), none.alias("new"))
    new = after.select("symbol", "data_referencia", none.alias("old"), bar.alias("new"))
    both = old.union(new).where("data_referencia is not null").groupBy("symbol", "data_referencia").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    change = F.when(F.col("old").isNull(), "filled").when(F.col("new").isNull(), "lost").otherwise("changed")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "symbol", "data_referencia", change.alias("change"), F.col("old.close").alias("old_close"), F.col("new.close").alias("new_close")
    )


def quote_gaps(silver: DataFrame) -> DataFrame:
    """Trading days that earlier bodies of a symbol held and its latest lacks.

    Needs ``snapshot_date`` and ``response_id`` next to the silver columns.
    ``place`` tells whether the day lies before, inside or after the days of
    the latest body; inside is a true gap.
    """
    held = silver.where("data_referencia is not null").groupBy("symbol", "data_referencia").agg(
        F.max(F.struct("snapshot_date", "response_id")).alias("held")
    )
    symbol = Window.partitionBy("symbol")
    known = held.withColumn("latest", F.max("held").over(symbol))
    own = F.when(F.col("held") == F.col("latest"), F.col("data_referencia"))
    known = known.withColumns({"first": F.min(own).over(symbol), "last": F.max(own).over(symbol)})
    day = F.col("data_referencia")
    return known.where("held != latest").select(
        "symbol", "data_referencia",
        F.col("latest.snapshot_date").alias("latest_snapshot"), F.col("held.snapshot_date").alias("last_held"),
        F.when(day < F.col("first"), "before").when(day > F.col("last"), "after").otherwise("inside").alias("place"),
    )


def plan_quote_backfill(silver: DataFrame, compact_days: int = COMPACT_DAYS) -> DataFrame:
    """Each symbol's runs of missing market days after its first day.

    A market day is one on which any symbol has a row.  Market days are numbered,
    so a run shows as a jump between two neighbouring days of a symbol and no
    missing day has to be generated.  ``needs_full`` marks runs that start before
    the latest ``compact_days`` market days.
    """
    held = silver.where("data_referencia is not null").select("symbol", "data_referencia").distinct()
    # One row per calendar day at most, hence a window over all of them.
    order, every = Window.orderBy("data_referencia"), Window.partitionBy()
    market = held.select("data_referencia").distinct().select(
        "data_referencia", F.row_number().over(order).cast("long").alias("number"),
        F.lag("data_referencia").over(order).alias("day_before"), F.lead("data_referencia").over(order).alias("day_after"),
        F.count("*").over(every).alias("days"), F.max("data_referencia").over(every).alias("last_day"),
    )
    own = Window.partitionBy("symbol").orderBy("data_referencia")
    missing = F.coalesce(F.lead("number").over(own), F.col("days") + 1) - F.col("number") - 1
    return held.join(market, "data_referencia").select(
        "symbol", F.col("day_after").alias("first_missing"),
        F.coalesce(F.lead("day_before").over(own), "last_day").alias("last_missing"),
        missing.alias("missing_days"), (F.col("number") + 1 <= F.col("days") - compact_days).alias("needs_full"),
    ).where("missing_days > 0")
