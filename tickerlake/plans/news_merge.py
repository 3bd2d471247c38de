"""Add newly scraped articles to the news collection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickerlake import sinks
from tickerlake.operators import cards as C
from tickerlake.plans.lake_jobs import DEFAULT_COLLECTED_AT, DEFAULT_SOURCE, lake_paths
from tickerlake.schemas import NEWS_DOCUMENTS
from tickerlake.session import run_folder, use_utc
from tickerlake.sources.bronze import scan_news_collection
from tickerlake.sources.tables import read_table


def merge_news(spark: SparkSession, pages: DataFrame, target: str, collected_at: dt.datetime, source: str, fmt: str = "parquet") -> dict:
    """Append one document for each scraped link that the collection lacks.

    Earlier documents are never rewritten.  A link on several cards takes title
    and category from the latest crawl, then the larger page id, then the first
    position.  Ids come from the link, so a repeated run adds nothing.  Returns
    the number of documents kept and added; a failed write raises.
    """
    cards = C.kept_cards_absolute(pages).groupBy("link").agg(
        F.max_by(F.struct("titulo", "categoria"), F.struct("fetched_at", "page_id", -F.col("position"))).alias("card")
    )
    earlier = scan_news_collection(spark, target, fmt)
    kept = earlier.count()
    unseen = cards.join(earlier.select("link"), "link", "left_anti").select(
        F.substring(F.sha2("link", 256), 1, 24).alias("_id"), "card.titulo", "link", "card.categoria",
        F.lit(source).alias("fonte"), F.lit(collected_at).cast("timestamp").alias("data_coleta"),
    )
    seen = Observation("added")
    unseen.select(*NEWS_DOCUMENTS.fieldNames()).observe(seen, F.count(F.lit(1)).alias("n")).write.format(fmt).mode("append").save(target)
    return {"kept": kept, "added": seen.get["n"]}


def merge_scraped_news(
    spark: SparkSession, data_dir: str, collected_at: dt.datetime = DEFAULT_COLLECTED_AT, source: str = DEFAULT_SOURCE, root: str | None = None
) -> DataFrame:
    """The news collection after adding the unseen articles of all crawled pages."""
    use_utc(spark)
    target = lake_paths(root or run_folder(spark, "merge"))["collection"]
    sinks.replace_collection(read_table(spark, data_dir, "news_documents"), target)
    merge_news(spark, read_table(spark, data_dir, "news_pages"), target, collected_at, source)
    return scan_news_collection(spark, target)
