"""Reports over crawled news listing pages (``news_pages``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators import cards as C
from tickerlake.session import use_utc
from tickerlake.sources.tables import read_table

# Collection time and source name stamped on scraped documents by default.
DEFAULT_COLLECTED_AT = dt.datetime(2025, 3, 31, 12, 0, 0, tzinfo=dt.timezone.utc)
DEFAULT_SOURCE = "site"


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "news_pages")


def extract_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every news card of every crawled page, in document order."""
    return C.extract_cards(_pages(spark, data_dir))


def extract_cards_parser_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card extraction with the tree-building rules of the standard-library
    HTML parser on broken markup: void elements close at once, an end tag
    pops back to its most recent open match, stray end tags are ignored,
    and unclosed elements end with the document.  These are the rules
    ``extract_cards`` already applies, so both give the same rows."""
    return extract_cards(spark, data_dir)


def complete_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards worth keeping: non-empty title, a link tag and a category tag."""
    return C.complete_cards(extract_cards(spark, data_dir))


def recover_cards_after_layout_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards of pages whose changed layout hides them from the known classes."""
    return C.recover_cards(_pages(spark, data_dir))


def card_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: cards found, kept, skipped, missing parts, layout flag."""
    return C.card_audit(C.page_card_counts(_pages(spark, data_dir)))


def absolute_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept card links made absolute with their page's site origin."""
    return C.absolute_links(C.kept_cards_absolute(_pages(spark, data_dir)))


def to_news_documents(spark: SparkSession, data_dir: str,
                      collected_at: dt.datetime = DEFAULT_COLLECTED_AT,
                      source: str = DEFAULT_SOURCE) -> DataFrame:
    """Kept cards as collection documents with ids, source and time."""
    kept = C.kept_cards_absolute(_pages(spark, data_dir))
    return C.to_news_documents(kept, collected_at, source)


def layout_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawls suddenly showing no cards after a crawl that had some."""
    return C.layout_change_alerts(C.page_card_counts(_pages(spark, data_dir)))


def new_cards_per_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept cards not already on the previous crawl of the same page."""
    return C.new_cards_per_crawl(_pages(spark, data_dir))
