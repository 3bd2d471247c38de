"""Jobs that write the lake: landing, exports, silver and gold rebuilds,
the daily run, the news refresh and the weekly monitor.

Each job takes explicit paths.  The ``*_report`` helpers run a job on the
raw tables of a folder and read back what it wrote, under a fresh run
folder of the shared checkpoint location.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake import sinks
from tickerlake.operators import cards as C
from tickerlake.operators import monitoring as M
from tickerlake.operators import news as N
from tickerlake.operators import quote_history as H
from tickerlake.operators import quotes as Q
from tickerlake.schemas import BRONZE_NEWS_FILE, NEWS_DOCUMENTS, VOLUME_METRICS
from tickerlake.session import run_folder, use_utc
from tickerlake.sources import bronze as B
from tickerlake.sources import lake as L
from tickerlake.sources.tables import read_table

DEFAULT_RUN_DAY = dt.date(2025, 3, 31)
DEFAULT_MONITOR_DAY = dt.date(2025, 3, 30)
DEFAULT_COLLECTED_AT = dt.datetime(2025, 3, 31, 12, 0, 0, tzinfo=dt.timezone.utc)
DEFAULT_SOURCE = "site"


def lake_paths(root: str) -> dict[str, str]:
    """Table locations under a lake root."""
    r = root.rstrip("/")
    return {
        "silver_quotes": f"{r}/silver/cotacoes",
        "silver_news": f"{r}/silver/noticias",
        "gold_weekly": f"{r}/gold/agg_acoes_semanal",
        "gold_daily_news": f"{r}/gold/agg_noticias_por_dia",
        "collection": f"{r}/collection/noticias",
        "volume_metrics": f"{r}/metadata/volume_metrics",
    }


# -- landing -----------------------------------------------------------------

def land_quote_responses(responses: DataFrame, root: str) -> DataFrame:
    """Land ok and no_series bodies in bronze; return the landed rows.

    The latest call per (normal symbol, snapshot day) wins.  Only the keys
    in ``responses`` are replaced; other snapshots stay.
    """
    landed = Q.select_landing_winners(Q.classify_quote_responses(responses))
    sinks.write_bronze_quotes(landed, root)
    return landed


def load_refetched_quotes(spark: SparkSession, responses: DataFrame, refetches: DataFrame, root: str) -> None:
    """Land quotes that were requested again, then rebuild the quote tables.

    A refetch replaces a landed body only if it is the later call, so it is
    judged beside the earlier calls of its symbol and snapshot day.  Other keys
    are neither read again nor written.
    """
    symbol = Q.landing_symbol("symbol").alias("land_symbol")
    keys = refetches.select(symbol, "snapshot_date").distinct()
    earlier = responses.select("*", symbol).join(keys, ["land_symbol", "snapshot_date"], "left_semi").select(*responses.columns)
    land_quote_responses(earlier.unionByName(refetches), root)
    paths = lake_paths(root)
    sinks.write_silver(bronze_silver_quotes(spark, root), paths["silver_quotes"])
    sinks.write_gold(Q.weekly_quote_summary(L.read_silver(spark, paths["silver_quotes"], "quotes")), paths["gold_weekly"])


def export_news_to_bronze(docs: DataFrame, root: str, day: dt.date) -> bool:
    """Export the collection as ``day``'s bronze news file (skipped if empty)."""
    return sinks.write_bronze_news(docs, root, day)


# -- bronze -> silver -> gold ---------------------------------------------------

def bronze_silver_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Silver quotes from every landed bronze quote file."""
    return Q.silver_quotes(B.scan_quote_responses(spark, root))


def bronze_silver_news(spark: SparkSession, root: str) -> DataFrame:
    """Silver news from every bronze news export file, JSON Lines or arrays."""
    return N.silver_news(B.exported_documents(spark, root))


def transform_bronze_to_gold(spark: SparkSession, root: str) -> dict[str, str]:
    """The Spark job: bronze -> silver (written) -> gold (written).

    Gold is computed from the written silver tables, so bronze JSON is
    parsed once and the aggregates read columnar Parquet.
    """
    use_utc(spark)
    paths = lake_paths(root)
    sinks.write_silver(bronze_silver_news(spark, root), paths["silver_news"])
    sinks.write_silver(bronze_silver_quotes(spark, root), paths["silver_quotes"])
    news = L.read_silver(spark, paths["silver_news"], "news")
    quotes = L.read_silver(spark, paths["silver_quotes"], "quotes")
    sinks.write_gold(N.daily_news_counts(news), paths["gold_daily_news"])
    sinks.write_gold(Q.weekly_quote_summary(quotes), paths["gold_weekly"])
    return paths


def run_daily_load(spark: SparkSession, responses: DataFrame, docs: DataFrame,
                   root: str, day: dt.date) -> dict[str, str]:
    """Daily run for ``day``: land the day's quote responses and the
    collection as the day's news export, then rebuild silver and gold.

    Every write is idempotent for the day (dynamic overwrite of the day's
    bronze keys, full replacement of silver and gold), so rerunning after a
    stop at any step leaves the tables of one uninterrupted run.
    """
    use_utc(spark)
    todays = responses.where(F.col("snapshot_date") == F.lit(day))
    land_quote_responses(todays, root)
    export_news_to_bronze(docs, root, day)
    return transform_bronze_to_gold(spark, root)


def backfill_bronze(spark: SparkSession, data_dir: str, root: str, before: dt.date) -> None:
    """Land the history from the raw tables: quote bodies of snapshot days
    before ``before``, and news exports up to and including that day.  The daily
    load replaces that day's export, unless the collection is empty."""
    use_utc(spark)
    responses = read_table(spark, data_dir, "quote_responses").where(F.col("snapshot_date") < F.lit(before))
    land_quote_responses(responses, root)
    exports = N.distinct_export_rows(read_table(spark, data_dir, "news_exports")).where(
        F.col("export_date") <= F.lit(before)
    )
    sinks.write_bronze_exports(exports, root)


def daily_load_report(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_RUN_DAY,
                      root: str | None = None) -> DataFrame:
    """Backfill bronze before ``day``, run the daily load for ``day`` and
    return the gold daily news counts it wrote."""
    root = root or run_folder(spark, "daily-load")
    backfill_bronze(spark, data_dir, root, day)
    responses = read_table(spark, data_dir, "quote_responses").where(F.col("snapshot_date") <= F.lit(day))
    docs = read_table(spark, data_dir, "news_documents")
    paths = run_daily_load(spark, responses, docs, root, day)
    return L.read_gold(spark, paths["gold_daily_news"], "daily_news")


# -- reports over written tables ---------------------------------------------

def land_quote_responses_report(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land every response of the table and list the landed keys."""
    use_utc(spark)
    root = root or run_folder(spark, "landing")
    landed = land_quote_responses(read_table(spark, data_dir, "quote_responses"), root)
    winners = landed.select("symbol", "snapshot_date", "response_id", "status")
    files = B.scan_quote_responses(spark, root).join(winners, ["symbol", "snapshot_date"])
    return files.select(*winners.columns, "body")


def apply_quote_refetches(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the refetched quotes into the lake and list every trading day this
    filled, changed or lost, with its close before and after."""
    use_utc(spark)
    root = root or run_folder(spark, "refetches")
    responses, refetches = (read_table(spark, data_dir, t) for t in ("quote_responses", "quote_refetches"))

    def store_latest(calls: DataFrame, name: str) -> DataFrame:
        """Latest quotes of the bodies now in the lake; the calls tell their order."""
        order = Q.select_landing_winners(Q.classify_quote_responses(calls)).select("symbol", "snapshot_date", "response_id")
        bodies = B.scan_quote_responses(spark, root).join(order, ["symbol", "snapshot_date"])
        latest = Q.latest_snapshot_quotes(Q.silver_quotes(bodies, keep=("snapshot_date", "response_id")))
        latest.write.parquet(f"{root}/reports/{name}")
        return spark.read.parquet(f"{root}/reports/{name}")

    land_quote_responses(responses, root)
    before = store_latest(responses, "quotes_before")
    load_refetched_quotes(spark, responses, refetches, root)
    return H.changed_quotes(before, store_latest(responses.unionByName(refetches), "quotes_after"))


def scan_quote_responses_report(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land every response, then scan the landed files back by path."""
    use_utc(spark)
    root = root or run_folder(spark, "scan")
    land_quote_responses(read_table(spark, data_dir, "quote_responses"), root)
    return B.scan_quote_responses(spark, root)


def read_bronze_quotes_report(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land every response, then read the files as JSON documents."""
    use_utc(spark)
    root = root or run_folder(spark, "bronze-quotes")
    land_quote_responses(read_table(spark, data_dir, "quote_responses"), root)
    return B.read_bronze_quotes(spark, root)


def read_bronze_news_report(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land every export as JSON Lines, then read it back with its schema."""
    use_utc(spark)
    root = root or run_folder(spark, "bronze-news")
    exports = N.distinct_export_rows(read_table(spark, data_dir, "news_exports"))
    sinks.write_bronze_exports(exports, root)
    return B.read_bronze_news(spark, root)


def export_news_report(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_RUN_DAY,
                       root: str | None = None) -> DataFrame:
    """Export the collection as ``day``'s bronze file and read it back."""
    use_utc(spark)
    root = root or run_folder(spark, "export")
    export_news_to_bronze(read_table(spark, data_dir, "news_documents"), root, day)
    raw = (
        spark.read.schema(T.StructType(BRONZE_NEWS_FILE.fields + [T.StructField("export_date", T.DateType())]))
        .option("basePath", f"{root}/news_data")
        .json(f"{root}/news_data/export_date={day.isoformat()}")
    )
    return raw.where(F.col("export_date") == F.lit(day)).select(
        "export_date", "_id", "titulo", "link", "categoria", "fonte", "data_coleta"
    )


def extended_json_round_trip(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Export the collection in Extended JSON, read it back, type it."""
    exported = export_news_report(spark, data_dir, DEFAULT_RUN_DAY, root)
    silver = N.silver_news_from_fields(exported)
    return silver.select(
        F.col("noticias_id").alias("_id"), F.col("titulo_noticia").alias("titulo"),
        F.col("link_noticia").alias("link"), F.col("categoria_noticia").alias("categoria"),
        F.col("fonte_noticia").alias("fonte"), "data_coleta",
    )


def read_silver_range_report(spark: SparkSession, data_dir: str,
                             start: dt.date = dt.date(2024, 12, 23), end: dt.date = dt.date(2025, 1, 5),
                             root: str | None = None) -> DataFrame:
    """Write silver quotes, then read back only the days in [start, end]."""
    from tickerlake.plans import quote_reports

    root = root or run_folder(spark, "silver-range")
    path = lake_paths(root)["silver_quotes"]
    sinks.write_silver(quote_reports.silver_quotes(spark, data_dir), path)
    return L.read_silver_range(spark, path, start, end)


def transform_bronze_to_gold_report(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land all quote bodies and exports, run the Spark job, read gold weekly."""
    use_utc(spark)
    root = root or run_folder(spark, "transform")
    land_quote_responses(read_table(spark, data_dir, "quote_responses"), root)
    sinks.write_bronze_exports(N.distinct_export_rows(read_table(spark, data_dir, "news_exports")), root)
    paths = transform_bronze_to_gold(spark, root)
    return L.read_gold(spark, paths["gold_weekly"], "weekly")


# -- news collection -----------------------------------------------------------

def refresh_news(spark: SparkSession, pages: DataFrame, target: str,
                 collected_at: dt.datetime, source: str, fmt: str = "parquet") -> dict:
    """Scrape pages into documents and replace the collection with them."""
    kept = C.kept_cards_absolute(pages)
    docs = C.to_news_documents(kept, collected_at, source).select(*NEWS_DOCUMENTS.fieldNames())
    return sinks.replace_collection(docs, target, fmt)


def refresh_news_collection(spark: SparkSession, data_dir: str,
                            collected_at: dt.datetime = DEFAULT_COLLECTED_AT,
                            source: str = DEFAULT_SOURCE, root: str | None = None) -> DataFrame:
    """Replace the collection with every kept card of the crawled pages."""
    use_utc(spark)
    root = root or run_folder(spark, "refresh")
    target = lake_paths(root)["collection"]
    previous = read_table(spark, data_dir, "news_documents")
    sinks.replace_collection(previous, target)
    refresh_news(spark, read_table(spark, data_dir, "news_pages"), target, collected_at, source)
    return B.scan_news_collection(spark, target)


def record_source_volumes(spark: SparkSession, responses: DataFrame, docs: DataFrame,
                          target: str, day: dt.date, fmt: str = "parquet") -> DataFrame:
    """Count both sources for ``day`` and append both rows in one write.

    The two counts are evaluated before anything is written; a failing
    quote count raises and nothing is stored.
    """
    classified = Q.classify_quote_responses(responses)
    rows = M.volume_metrics(M.quote_source_volume(classified, day), M.news_source_volume(docs, day)).collect()
    metrics = spark.createDataFrame(rows, VOLUME_METRICS)
    sinks.append_volume_metrics(metrics, target, fmt)
    return metrics


def record_source_volumes_report(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_MONITOR_DAY,
                                 root: str | None = None) -> DataFrame:
    """Run the weekly monitor for ``day``; return the two appended rows."""
    use_utc(spark)
    root = root or run_folder(spark, "monitor")
    target = lake_paths(root)["volume_metrics"]
    return record_source_volumes(
        spark, read_table(spark, data_dir, "quote_responses"), read_table(spark, data_dir, "news_documents"),
        target, day,
    )


def append_volume_metrics_report(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_MONITOR_DAY,
                                 root: str | None = None) -> DataFrame:
    """Seed the metrics log with the stored history, append the monitor's
    two rows for ``day`` and read the whole log back."""
    use_utc(spark)
    root = root or run_folder(spark, "metrics")
    target = lake_paths(root)["volume_metrics"]
    sinks.append_volume_metrics(read_table(spark, data_dir, "volume_metrics"), target)
    record_source_volumes(
        spark, read_table(spark, data_dir, "quote_responses"), read_table(spark, data_dir, "news_documents"),
        target, day,
    )
    return spark.read.schema(VOLUME_METRICS).parquet(target)
