"""News operators: bronze exports -> silver news -> gold daily counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.parsing import day_key, parse_instant
from tickerlake.functions.payload import is_json, object_keys
from tickerlake.schemas import BRONZE_NEWS_DOC

SILVER_NEWS_COLUMNS = ("noticias_id", "titulo_noticia", "link_noticia", "categoria_noticia",
                       "fonte_noticia", "data_coleta", "data_particao")


def decode_export_doc(doc) -> F.Column:
    """Decode an exported document with the declared Extended JSON schema."""
    doc = F.col(doc) if isinstance(doc, str) else doc
    return F.when(is_json(doc), F.from_json(doc, BRONZE_NEWS_DOC, {"mode": "PERMISSIVE"}))


def distinct_export_rows(exports: DataFrame) -> DataFrame:
    """Each (export_id, position) once: landed-twice exports are exact copies."""
    return exports.dropDuplicates(["export_id", "position"])


def silver_news_from_fields(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver news from decoded bronze fields (``_id``, ..., ``data_coleta``).

    Unwraps the id and the collection time, renames the fields and adds the
    UTC day key; no row is dropped.
    """
    ts = parse_instant(F.col("data_coleta").getField("$date"))
    return df.select(
        *keep,
        F.col("_id").getField("$oid").alias("noticias_id"),
        F.col("titulo").alias("titulo_noticia"),
        F.col("link").alias("link_noticia"),
        F.col("categoria").alias("categoria_noticia"),
        F.col("fonte").alias("fonte_noticia"),
        ts.alias("data_coleta"),
        day_key(ts).alias("data_particao"),
    )


def silver_news(exports: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver news rows from export rows holding the document text in ``doc``."""
    decoded = exports.select(*keep, decode_export_doc("doc").alias("d")).select(*keep, "d.*")
    return silver_news_from_fields(decoded, keep=keep)


def daily_news_counts(silver: DataFrame) -> DataFrame:
    """Rows per collection day and category; NULL keys form their own groups."""
    return (
        silver.groupBy("data_particao", "categoria_noticia")
        .agg(F.count(F.lit(1)).alias("total_noticias"))
    )


def first_sighting(silver: DataFrame, key: str, order: list) -> DataFrame:
    """Keep one row per non-NULL ``key``: the first by ``order``.

    A partial min_by aggregate collapses repeats before the shuffle, so a
    link exported on many days moves once per partition, not once per copy.
    """
    rank = F.struct(*order)
    values = F.struct(*[c for c in SILVER_NEWS_COLUMNS if c != key])
    return (
        silver.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min_by(values, rank).alias("v"))
        .select(key, "v.*")
        .select(*SILVER_NEWS_COLUMNS)
    )


def first_sighting_by_id(silver: DataFrame) -> DataFrame:
    """One row per news id: earliest export day, then export id, then position."""
    return first_sighting(silver, "noticias_id", ["export_date", "export_id", "position"])


def first_sighting_by_link(silver: DataFrame) -> DataFrame:
    """One row per article link, whatever id a re-scrape gave it.

    Earliest export day, then earliest collection time (NULL last), then
    export id and position.
    """
    late_null = F.coalesce(F.col("data_coleta"), F.lit("9999-12-31 23:59:59").cast("timestamp"))
    return first_sighting(
        silver, "link_noticia",
        [F.col("export_date"), F.col("data_coleta").isNull().alias("no_time"), late_null.alias("t"),
         F.col("export_id"), F.col("position")],
    )


def news_export_repeats(silver: DataFrame) -> DataFrame:
    """Per link: silver rows, distinct ids, distinct exports, time range.

    Rows are counted as distinct (export_id, position) pairs, so exports
    landed twice count once without deduplicating documents first.
    """
    return (
        silver.where(F.col("link_noticia").isNotNull())
        .groupBy("link_noticia")
        .agg(
            F.count_distinct(F.struct("export_id", "position")).alias("n_rows"),
            F.count_distinct("noticias_id").alias("n_ids"),
            F.count_distinct("export_id").alias("n_exports"),
            F.min("data_coleta").alias("first_collected"),
            F.max("data_coleta").alias("last_collected"),
        )
    )


def approx_distinct_links_per_day(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct links per collection day.

    With ``rsd`` 0.01 the estimate stays well inside a 5% error while each
    day's sketch stays a few kilobytes however many links it holds.
    """
    return (
        silver.groupBy("data_particao")
        .agg(F.approx_count_distinct("link_noticia", rsd).cast("double").alias("approx_links"))
    )


def parse_instants(exports: DataFrame) -> DataFrame:
    """Every distinct collection-time text with its UTC instant and day key.

    Only docs that are JSON and hold the time as a JSON string count.  A doc
    that repeats a key is no variant, so its time comes from the declared schema.
    """
    v = F.try_parse_json("doc")
    node = F.try_variant_get(v, "$.data_coleta['$date']", "variant")
    text = F.try_variant_get(v, "$.data_coleta['$date']", "string")
    is_text = F.schema_of_variant(node) == F.lit("STRING")
    declared = decode_export_doc("doc").getField("data_coleta").getField("$date")
    declared = F.when(~declared.startswith("{"), declared)
    raw = exports.select(F.when(v.isNull(), declared).when(is_text, text).alias("raw")).where(F.col("raw").isNotNull()).distinct()
    ts = parse_instant("raw")
    return raw.select("raw", ts.alias("ts"), day_key(ts).alias("day_key"))


def quarantine_bad_exports(exports: DataFrame) -> DataFrame:
    """Exported documents that cannot be typed, with the first failing reason.

    not_json: no JSON object; no_id: ``_id.$oid`` absent or not text;
    bad_time: ``data_coleta.$date`` absent or not an ISO-8601 instant.
    """
    doc = F.col("doc")
    v = F.try_parse_json(doc)
    is_object = object_keys(doc).isNotNull()
    oid_node = F.try_variant_get(v, "$._id['$oid']", "variant")
    oid_ok = F.when(v.isNotNull(), F.schema_of_variant(oid_node) == F.lit("STRING")).otherwise(
        decode_export_doc(doc).getField("_id").getField("$oid").isNotNull()
    )
    date_node = F.try_variant_get(v, "$.data_coleta['$date']", "variant")
    date_text = F.when(
        v.isNotNull(),
        F.when(F.schema_of_variant(date_node) == F.lit("STRING"),
               F.try_variant_get(v, "$.data_coleta['$date']", "string")),
    ).otherwise(decode_export_doc(doc).getField("data_coleta").getField("$date"))
    reason = (
        F.when(~is_object, F.lit("not_json"))
        .when(~F.coalesce(oid_ok, F.lit(False)), F.lit("no_id"))
        .when(parse_instant(date_text).isNull(), F.lit("bad_time"))
    )
    return (
        exports.select("export_id", "export_date", "position", reason.alias("reason"), "doc")
        .where(F.col("reason").isNotNull())
    )
