"""News beside the market, and the lake beside its sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators.monitoring import API_SOURCE, NEWS_SOURCE


def category_share_per_week(articles: DataFrame) -> DataFrame:
    """Share of each category among the articles of a week.

    ``articles`` are silver news rows, one per article.  A week is named by its
    Monday; articles without a day form a week of their own.
    """
    week = F.trunc(F.col("data_particao").try_cast("date"), "week")
    counts = articles.groupBy(week.alias("semana_inicio"), "categoria_noticia").agg(F.count("*").alias("total_noticias"))
    all_of_week = F.sum("total_noticias").over(Window.partitionBy("semana_inicio"))
    return counts.withColumn("share", F.col("total_noticias") / all_of_week)


def market_days_with_news(returns: DataFrame, articles: DataFrame) -> DataFrame:
    """Per trading day: articles since the last one, and how prices moved.

    ``returns`` has ``data_referencia``, ``close``, ``previous_close`` and
    ``daily_return`` of every quote.  An article counts on the first trading day
    on or after its own; those without such a day share a row with a NULL day.
    """
    moves = returns.groupBy("data_referencia").agg(
        F.count_if(F.col("close") > F.col("previous_close")).alias("symbols_up"),
        F.count_if(F.col("close") < F.col("previous_close")).alias("symbols_down"),
        F.median("daily_return").alias("median_return"),
    )
    news = articles.groupBy(F.col("data_particao").try_cast("date").alias("day")).agg(F.count("*").alias("n"))
    # Both sides have one row per calendar day, so one window takes them all.
    market = moves.select(F.col("data_referencia").alias("day"), F.lit(0).cast("long").alias("n"), F.col("data_referencia").alias("market"))
    ahead = Window.orderBy("day").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    days = market.union(news.select("day", "n", F.lit(None).cast("date")))
    dated = days.select("n", F.when(F.col("day").isNotNull(), F.min("market").over(ahead)).alias("data_referencia"))
    totals = dated.groupBy("data_referencia").agg(F.sum("n").alias("total_noticias"))
    return totals.join(moves, "data_referencia", "left").select(
        "data_referencia", "total_noticias",
        F.coalesce("symbols_up", F.lit(0)).alias("symbols_up"), F.coalesce("symbols_down", F.lit(0)).alias("symbols_down"), "median_return",
    )


def check_lake_against_sources(metrics: DataFrame, quote_keys: DataFrame, news_rows: DataFrame) -> DataFrame:
    """What the lake landed beside each count that the monitor stored.

    ``quote_keys`` and ``news_rows`` have ``data_referencia`` and ``lake_rows``.
    A day that the lake lacks counts 0; a source that it doesn't hold gives NULL.
    """
    stored = metrics.groupBy("fonte", "data_referencia").agg(F.max("volumetria_registros").alias("source_rows"))
    lake = quote_keys.select(F.lit(API_SOURCE).alias("fonte"), "data_referencia", "lake_rows").union(
        news_rows.select(F.lit(NEWS_SOURCE), "data_referencia", "lake_rows")
    )
    rows = F.when(F.col("fonte").isin(API_SOURCE, NEWS_SOURCE), F.coalesce("lake_rows", F.lit(0)))
    compared = stored.join(lake, ["fonte", "data_referencia"], "left").withColumn("lake_rows", rows.cast("long"))
    return compared.select("fonte", "data_referencia", "source_rows", "lake_rows", (F.col("lake_rows") - F.col("source_rows")).alias("difference"))
