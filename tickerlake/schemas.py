"""Declared schemas of every table the lake reads or writes.

Schemas are always declared, never inferred: inference costs an extra pass
over the data and turns date keys of a quote series into struct fields.
"""

from pyspark.sql import types as T

STR = T.StringType()

# Raw tables as landed by the collectors.
QUOTE_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("symbol", STR),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", STR),
])

NEWS_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", STR),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", STR),
])

NEWS_DOCUMENTS = T.StructType([
    T.StructField("_id", STR),
    T.StructField("titulo", STR),
    T.StructField("link", STR),
    T.StructField("categoria", STR),
    T.StructField("fonte", STR),
    T.StructField("data_coleta", T.TimestampType()),
])

NEWS_EXPORTS = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("export_date", T.DateType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("doc", STR),
])

VOLUME_METRICS = T.StructType([
    T.StructField("data_referencia", T.DateType()),
    T.StructField("fonte", STR),
    T.StructField("volumetria_registros", T.LongType()),
])

# A quote API body: metadata and a series keyed by trading day.  Reading
# the series as a map keeps the plan size independent of how many distinct
# days exist across files.  Each bar stays text and is decoded on its own, so
# one malformed bar does not cost the others.
QUOTE_PAYLOAD = T.StructType([
    T.StructField("Meta Data", T.MapType(STR, STR)),
    T.StructField("Time Series (Daily)", T.MapType(STR, STR)),
    T.StructField("Error Message", STR),
    T.StructField("Information", STR),
    T.StructField("Note", STR),
])

# The same body with its bars decoded, which only holds if every bar is an object or null.
QUOTE_BARS = T.StructType([
    T.StructField("Meta Data", T.MapType(STR, STR)),
    T.StructField("Time Series (Daily)", T.MapType(STR, T.MapType(STR, STR))),
    T.StructField("_corrupt_record", STR),
])

# One exported news document in Extended JSON.
BRONZE_NEWS_DOC = T.StructType([
    T.StructField("_id", T.StructType([T.StructField("$oid", STR)])),
    T.StructField("titulo", STR),
    T.StructField("link", STR),
    T.StructField("categoria", STR),
    T.StructField("fonte", STR),
    T.StructField("data_coleta", T.StructType([T.StructField("$date", STR)])),
])

# The same with the collection time as written, to tell text from other forms.
EXPORTED_NEWS = T.StructType(
    BRONZE_NEWS_DOC.fields[:-1] + [T.StructField("data_coleta", T.StructType([T.StructField("$date", T.VariantType())]))]
)

BRONZE_NEWS_FILE = T.StructType(
    BRONZE_NEWS_DOC.fields + [T.StructField("_corrupt_record", STR)]
)

BRONZE_QUOTE_FILE = T.StructType(
    QUOTE_PAYLOAD.fields + [T.StructField("_corrupt_record", STR)]
)

SILVER_QUOTES = T.StructType([
    T.StructField("symbol", STR),
    T.StructField("data_referencia", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("data_particao", STR),
])

SILVER_NEWS = T.StructType([
    T.StructField("noticias_id", STR),
    T.StructField("titulo_noticia", STR),
    T.StructField("link_noticia", STR),
    T.StructField("categoria_noticia", STR),
    T.StructField("fonte_noticia", STR),
    T.StructField("data_coleta", T.TimestampType()),
    T.StructField("data_particao", STR),
])

GOLD_WEEKLY_QUOTES = T.StructType([
    T.StructField("symbol", STR),
    T.StructField("ano", T.IntegerType()),
    T.StructField("semana", T.IntegerType()),
    T.StructField("preco_medio_fechamento_semanal", T.DoubleType()),
    T.StructField("volume_total_semanal", T.LongType()),
])

GOLD_DAILY_NEWS = T.StructType([
    T.StructField("data_particao", STR),
    T.StructField("categoria_noticia", STR),
    T.StructField("total_noticias", T.LongType()),
])

CARD = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("titulo", STR),
    T.StructField("link", STR),
    T.StructField("categoria", STR),
])

RAW_TABLES = {
    "quote_responses": QUOTE_RESPONSES,
    "quote_refetches": QUOTE_RESPONSES,
    "news_pages": NEWS_PAGES,
    "news_documents": NEWS_DOCUMENTS,
    "news_exports": NEWS_EXPORTS,
    "volume_metrics": VOLUME_METRICS,
}
