"""News reports over the raw ``news_exports`` and ``news_documents`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators import news as N
from tickerlake.session import use_utc
from tickerlake.sources.tables import read_table


def distinct_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each exported document once per export (landed-twice copies collapsed)."""
    use_utc(spark)
    return N.distinct_export_rows(read_table(spark, data_dir, "news_exports"))


def silver_with_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver news rows tied to their export day, export id and position.

    Exports landed twice are not collapsed here: every consumer either
    picks one row per key (first sightings), counts distinct values, or
    deduplicates its own narrow rows, so whole documents never need a
    shuffle just to drop copies.
    """
    use_utc(spark)
    exports = read_table(spark, data_dir, "news_exports")
    return N.silver_news(exports, keep=("export_date", "export_id", "position"))


def silver_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed silver news: one row per exported document per export."""
    return N.silver_news(distinct_exports(spark, data_dir))


def daily_news_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold daily report: silver news rows per collection day and category."""
    keys = silver_with_lineage(spark, data_dir).select(
        "export_id", "position", "data_particao", "categoria_noticia")
    return N.daily_news_counts(keys.dropDuplicates(["export_id", "position"]))


def first_sighting_news_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver news with each id kept once, as first exported."""
    return N.first_sighting_by_id(silver_with_lineage(spark, data_dir))


def first_sighting_news_by_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver news with each article link kept once, whatever its ids."""
    return N.first_sighting_by_link(silver_with_lineage(spark, data_dir))


def daily_news_counts_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily news report counting each article link once."""
    return N.daily_news_counts(first_sighting_news_by_link(spark, data_dir))


def approx_distinct_links_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct article links per collection day."""
    return N.approx_distinct_links_per_day(silver_with_lineage(spark, data_dir))


def news_export_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per link: rows, ids, exports and collection time range across exports."""
    return N.news_export_repeats(silver_with_lineage(spark, data_dir))


def parse_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct collection-time text of the exports, read as UTC."""
    use_utc(spark)
    return N.parse_instants(read_table(spark, data_dir, "news_exports"))


def quarantine_bad_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported documents that cannot be typed, with the first failing reason."""
    use_utc(spark)
    bad = N.quarantine_bad_exports(read_table(spark, data_dir, "news_exports"))
    return bad.dropDuplicates(["export_id", "position"])


def scan_news_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole news collection with its declared schema."""
    use_utc(spark)
    return read_table(spark, data_dir, "news_documents")
