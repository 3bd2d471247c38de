"""Reports on price history, missing quotes and news beside the market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import market_news as MN
from tickerlake.operators import monitoring as M
from tickerlake.operators import quote_history as H
from tickerlake.operators import quotes as Q
from tickerlake.plans import lake_jobs, news_reports, quote_reports
from tickerlake.session import use_utc
from tickerlake.sources.tables import read_table


def price_trends(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Moving average of the close and fall from its peak, per trading day."""
    return H.price_trends(quote_reports.latest_snapshot_quotes(spark, data_dir), n)


def quote_bar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every daily bar and the snapshot days it was current."""
    return H.quote_bar_history(quote_reports.silver_with_lineage(spark, data_dir))


def quote_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading days that a symbol's latest snapshot lacks though earlier ones,
    of the daily run or of extra calls, held them."""
    use_utc(spark)
    calls = read_table(spark, data_dir, "quote_responses").union(read_table(spark, data_dir, "quote_refetches"))
    landed = Q.select_landing_winners(Q.classify_quote_responses(calls))
    return H.quote_gaps(Q.silver_quotes(landed, keep=("snapshot_date", "response_id")))


def apply_quote_refetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading days that loading the refetched quotes into the lake filled, changed or lost."""
    return lake_jobs.apply_quote_refetches(spark, data_dir)


def plan_quote_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing market days to request again, and with which answer size."""
    return H.plan_quote_backfill(quote_reports.silver_quotes(spark, data_dir))


def category_share_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly share of each category among articles counted once by link."""
    return MN.category_share_per_week(news_reports.first_sighting_news_by_link(spark, data_dir))


def market_days_with_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trading day: new articles, symbols up and down, and the median return."""
    returns = quote_reports.daily_quote_returns(spark, data_dir)
    return MN.market_days_with_news(returns, news_reports.first_sighting_news_by_link(spark, data_dir))


def check_lake_against_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored source counts beside what the lake landed for the same day."""
    keys = quote_reports.lake_volume_counts(spark, data_dir)
    news = M.news_counts_per_export_day(read_table(spark, data_dir, "news_exports"))
    return MN.check_lake_against_sources(
        read_table(spark, data_dir, "volume_metrics"),
        keys.select(F.col("snapshot_date").alias("data_referencia"), F.col("date_keys").alias("lake_rows")),
        news.select("data_referencia", F.col("volumetria_registros").alias("lake_rows")),
    )
