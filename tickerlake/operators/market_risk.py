"""How strongly each symbol swings, and how closely it follows the market."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def symbol_market_risk(latest: DataFrame) -> DataFrame:
    """Volatility, beta and correlation with the market of every symbol.

    ``latest`` has one row per symbol and day; rows without a day or a close above 0
    are left out.  A return needs closes on two neighbouring market days, those on
    which any symbol has a row, so none spans a gap.  The market's return is the mean
    of all symbols' returns of the day.  Measures that need more returns, or any
    movement, are NULL.
    """
    quotes = latest.where("data_referencia is not null and close > 0").select("symbol", "data_referencia", "close")
    # One row per calendar day at most, hence a window over all of them.
    calendar = quotes.select("data_referencia").distinct().select(
        "data_referencia", F.lag("data_referencia").over(Window.orderBy("data_referencia")).alias("day_before")
    )
    own = Window.partitionBy("symbol").orderBy("data_referencia")
    steps = quotes.select(
        "symbol", "data_referencia", (F.col("close") / F.lag("close").over(own) - 1).alias("r"), F.lag("data_referencia").over(own).alias("held_before")
    )
    returns = steps.join(calendar, "data_referencia").where("held_before = day_before").select("symbol", "data_referencia", "r")
    market = returns.groupBy("data_referencia").agg(F.avg("r").alias("m"))
    sums = returns.join(market, "data_referencia").groupBy("symbol").agg(
        F.count("*").alias("n_returns"), F.stddev_samp("r").alias("volatility"), F.stddev_samp("m").alias("market"), F.covar_samp("r", "m").alias("together")
    )
    return sums.select(
        "symbol", "n_returns", "volatility",
        F.try_divide("together", F.col("market") * F.col("market")).alias("beta"),
        F.try_divide("together", F.col("market") * F.col("volatility")).alias("correlation"),
    )
