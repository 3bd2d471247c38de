"""Reference SQL (DuckDB dialect) for the reports whose result can be
stated exactly, over the raw tables registered as views under their names.

Tests run each statement and compare it with the Spark job of the same
name.  The statements are written independently of the Spark plans: JSON
is walked with DuckDB's JSON functions and repeated keys are resolved
with window functions, so a shared mistake is unlikely.
"""

# -- shared steps ----------------------------------------------------------------

_STATUS = """
CASE
  WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'invalid'
  WHEN list_contains(json_keys(body), 'Error Message') THEN 'error'
  WHEN len(json_keys(body)) = 0 THEN 'empty'
  WHEN NOT list_contains(json_keys(body), 'Time Series (Daily)') THEN 'no_series'
  ELSE 'ok'
END"""

_RESPONSES = f"""
responses AS (
  SELECT DISTINCT response_id, symbol, snapshot_date, fetched_at, http_status, body FROM quote_responses
),
classified AS (
  SELECT *, {_STATUS} AS status FROM responses
)"""

_LANDED = _RESPONSES + """,
landed AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT upper(trim(symbol)) AS land_symbol, *,
           row_number() OVER (PARTITION BY upper(trim(symbol)), snapshot_date
                              ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM classified WHERE status IN ('ok', 'no_series')
  ) WHERE rn = 1
)"""


def _entries(source: str) -> str:
    """Distinct date keys (last value wins) of the series of ``source`` rows."""
    return f"""
all_entries AS (
  SELECT s.*, json_extract_string(s.body, '$."Meta Data"."2. Symbol"') AS meta_symbol,
         e.key AS data_str, e.value AS bar, e.type AS bar_type, e.id AS entry_pos
  FROM {source} s,
       json_each(json_extract(s.body, '$."Time Series (Daily)"')) e
  WHERE s.status = 'ok'
),
entries AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY response_id, data_str ORDER BY entry_pos DESC) AS rn
    FROM all_entries
  ) WHERE rn = 1
)"""


_PRICE = "try_cast(nullif(regexp_replace({c}, '[^0-9.]', '', 'g'), '') AS DOUBLE)"
_VOLUME = "try_cast(nullif(regexp_replace({c}, '[^0-9]', '', 'g'), '') AS BIGINT)"
_DAY = ("CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}([ T].*)?$') "
        "THEN try_cast(regexp_extract({c}, '^([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})', 1) AS DATE) END")


def _field(name: str) -> str:
    return f"""json_extract_string(bar, '$."{name}"')"""


_SILVER_SELECT = f"""
  SELECT meta_symbol AS symbol,
         {_DAY.format(c='data_str')} AS data_referencia,
         {_PRICE.format(c=_field('1. open'))} AS open,
         {_PRICE.format(c=_field('2. high'))} AS high,
         {_PRICE.format(c=_field('3. low'))} AS low,
         {_PRICE.format(c=_field('4. close'))} AS close,
         {_VOLUME.format(c=_field('5. volume'))} AS volume,
         strftime({_DAY.format(c='data_str')}, '%Y-%m-%d') AS data_particao,
         snapshot_date, response_id
  FROM entries WHERE bar_type <> 'NULL'"""

_SILVER = _LANDED + "," + _entries("landed") + f""",
silver AS ({_SILVER_SELECT}
)"""

_LATEST = _SILVER + """,
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, data_referencia
                                 ORDER BY snapshot_date DESC, response_id DESC) AS rn
    FROM silver
  ) WHERE rn = 1
)"""


def _weekly(source: str, iso: bool) -> str:
    year = "isoyear(data_referencia)" if iso else "year(data_referencia)"
    return f"""
SELECT symbol, CAST({year} AS INTEGER) AS ano, CAST(weekofyear(data_referencia) AS INTEGER) AS semana,
       avg(close) AS preco_medio_fechamento_semanal,
       CAST(sum(volume) AS BIGINT) AS volume_total_semanal
FROM {source}
GROUP BY ALL"""


_SILVER_COLS = "symbol, data_referencia, open, high, low, close, volume, data_particao"

# -- quotes -----------------------------------------------------------------------

CLASSIFY_QUOTE_RESPONSES_SQL = f"""
WITH {_RESPONSES}
SELECT response_id, status FROM classified
"""

RESPONSE_POLICY_SQL = f"""
WITH {_RESPONSES}
SELECT response_id, status,
       status IN ('ok', 'no_series') AS landed,
       CAST(CASE WHEN status = 'ok' THEN
                   coalesce(len(list_distinct(json_keys(json_extract(body, '$."Time Series (Daily)"')))), 0)
                 WHEN status IN ('no_series', 'empty') THEN 0 END AS BIGINT) AS monitor_count,
       status IN ('error', 'invalid') AS monitor_fails
FROM classified
"""

PARSE_QUOTE_PAYLOAD_SQL = f"""
WITH {_RESPONSES}, {_entries("classified")},
sizes AS (
  SELECT response_id, count(*) AS series_size, count(CASE WHEN bar_type = 'NULL' THEN 1 END) AS null_bars
  FROM entries GROUP BY response_id
)
SELECT c.response_id,
       json_extract_string(c.body, '$."Meta Data"."2. Symbol"') AS meta_symbol,
       json_extract_string(c.body, '$."Meta Data"."3. Last Refreshed"') AS last_refreshed,
       CASE WHEN c.status = 'ok' THEN CAST(coalesce(s.series_size, 0) AS INTEGER) END AS series_size,
       CASE WHEN c.status = 'ok' THEN CAST(coalesce(s.null_bars, 0) AS INTEGER) END AS null_bars,
       json_extract_string(c.body, '$."Error Message"') AS error_message,
       coalesce(json_extract_string(c.body, '$.Information'), json_extract_string(c.body, '$.Note')) AS information
FROM classified c LEFT JOIN sizes s ON s.response_id = c.response_id
WHERE c.status <> 'invalid'
"""

UNPIVOT_SERIES_SQL = f"""
WITH {_RESPONSES}, {_entries("classified")}
SELECT response_id, meta_symbol AS symbol, data_str, bar_type = 'NULL' AS bar_is_null,
       {_field('1. open')} AS open_text, {_field('2. high')} AS high_text,
       {_field('3. low')} AS low_text, {_field('4. close')} AS close_text,
       {_field('5. volume')} AS volume_text
FROM entries
"""

SILVER_QUOTES_SQL = f"""
WITH {_SILVER}
SELECT {_SILVER_COLS} FROM silver
"""

WEEKLY_QUOTE_SUMMARY_SQL = f"WITH {_SILVER}" + _weekly("silver", iso=False)
WEEKLY_QUOTE_SUMMARY_ISO_WEEK_SQL = f"WITH {_SILVER}" + _weekly("silver", iso=True)
WEEKLY_QUOTE_SUMMARY_LATEST_SQL = f"WITH {_LATEST}" + _weekly("latest", iso=False)
WEEKLY_QUOTE_SUMMARY_CORRECTED_SQL = f"WITH {_LATEST}" + _weekly("latest", iso=True)

LATEST_SNAPSHOT_QUOTES_SQL = f"""
WITH {_LATEST}
SELECT {_SILVER_COLS} FROM latest
"""

WEEK_KEYS_SQL = f"""
WITH {_SILVER}
SELECT DISTINCT data_referencia, CAST(year(data_referencia) AS INTEGER) AS ano,
       CAST(weekofyear(data_referencia) AS INTEGER) AS semana,
       CAST(isoyear(data_referencia) AS INTEGER) AS ano_iso
FROM silver WHERE data_referencia IS NOT NULL
"""

PARSE_NUMBERS_SQL = f"""
WITH {_RESPONSES}, {_entries("classified")},
raw AS (
  SELECT DISTINCT json_extract_string(f.value, '$') AS raw
  FROM entries, json_each(entries.bar) f
  WHERE entries.bar_type = 'OBJECT' AND f.type <> 'NULL'
    AND f.key IN ('1. open', '2. high', '3. low', '4. close', '5. volume')
)
SELECT raw, {_PRICE.format(c='raw')} AS price, {_VOLUME.format(c='raw')} AS volume FROM raw
"""

PARSE_DAYS_SQL = f"""
WITH {_RESPONSES}, {_entries("classified")},
raw AS (SELECT DISTINCT data_str AS raw FROM entries)
SELECT raw, {_DAY.format(c='raw')} AS day, strftime({_DAY.format(c='raw')}, '%Y-%m-%d') AS day_key FROM raw
"""

SNAPSHOT_OVERLAP_SQL = f"""
WITH {_SILVER}
SELECT symbol, data_referencia, count(*) AS n_snapshots,
       count(DISTINCT (open, high, low, close, volume)) AS n_versions
FROM silver GROUP BY ALL
"""

RESTATED_QUOTE_BARS_SQL = f"""
WITH {_SILVER},
ranked AS (
  SELECT *, row_number() OVER w_first AS r_first, row_number() OVER w_last AS r_last
  FROM silver WHERE data_referencia IS NOT NULL
  WINDOW w_first AS (PARTITION BY symbol, data_referencia ORDER BY snapshot_date, response_id),
         w_last AS (PARTITION BY symbol, data_referencia ORDER BY snapshot_date DESC, response_id DESC)
)
SELECT symbol, data_referencia,
       max(CASE WHEN r_first = 1 THEN snapshot_date END) AS first_snapshot,
       max(CASE WHEN r_last = 1 THEN snapshot_date END) AS last_snapshot,
       max(CASE WHEN r_first = 1 THEN close END) AS first_close,
       max(CASE WHEN r_last = 1 THEN close END) AS last_close,
       count(DISTINCT (open, high, low, close, volume)) AS n_versions
FROM ranked GROUP BY ALL
HAVING count(DISTINCT (open, high, low, close, volume)) >= 2
"""

LAKE_VOLUME_COUNTS_SQL = f"""
WITH {_LANDED}, {_entries("landed")}
SELECT l.snapshot_date, count(DISTINCT l.response_id) AS landed_files,
       CAST(count(e.data_str) AS BIGINT) AS date_keys,
       CAST(count(CASE WHEN e.bar_type <> 'NULL' THEN 1 END) AS BIGINT) AS silver_rows
FROM landed l LEFT JOIN entries e ON e.response_id = l.response_id
GROUP BY l.snapshot_date
"""

FAILED_LANDING_DAYS_SQL = f"""
WITH {_RESPONSES},
g AS (
  SELECT upper(trim(symbol)) AS symbol, snapshot_date, response_id, status, fetched_at,
         row_number() OVER (PARTITION BY upper(trim(symbol)), snapshot_date
                            ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM classified
)
SELECT symbol, snapshot_date, count(*) AS attempts,
       max(CASE WHEN rn = 1 THEN status END) AS last_status,
       max(CASE WHEN rn = 1 THEN fetched_at END) AS last_fetched_at
FROM g GROUP BY symbol, snapshot_date
HAVING count(CASE WHEN status IN ('ok', 'no_series') THEN 1 END) = 0
"""

QUARANTINE_BAD_RESPONSES_SQL = f"""
WITH {_RESPONSES}
SELECT response_id, symbol, snapshot_date, status,
       CASE WHEN status = 'error' THEN json_extract_string(body, '$."Error Message"')
            WHEN status = 'invalid' THEN
              CASE WHEN body IS NULL THEN 'null_body' WHEN NOT json_valid(body) THEN 'not_json' ELSE 'not_object' END
       END AS detail
FROM classified WHERE status IN ('invalid', 'error', 'empty')
"""

SYMBOL_MISMATCH_RESPONSES_SQL = f"""
WITH {_RESPONSES},
ok AS (
  SELECT response_id, symbol, json_extract_string(body, '$."Meta Data"."2. Symbol"') AS meta_symbol
  FROM classified WHERE status = 'ok'
)
SELECT * FROM (
  SELECT response_id, symbol, meta_symbol,
         CASE WHEN meta_symbol IS NULL OR upper(trim(symbol)) <> meta_symbol THEN 'meta_differs'
              WHEN symbol <> upper(trim(symbol)) THEN 'request_not_normalised' END AS kind
  FROM ok
) WHERE kind IS NOT NULL
"""

INVALID_QUOTE_BARS_SQL = f"""
WITH {_LANDED}, {_entries("landed")},
typed AS (
  SELECT land_symbol, snapshot_date, data_str, meta_symbol,
         {_DAY.format(c='data_str')} AS d,
         {_PRICE.format(c=_field('1. open'))} AS o, {_PRICE.format(c=_field('2. high'))} AS h,
         {_PRICE.format(c=_field('3. low'))} AS l, {_PRICE.format(c=_field('4. close'))} AS c,
         {_VOLUME.format(c=_field('5. volume'))} AS v
  FROM entries WHERE bar_type <> 'NULL'
)
SELECT * FROM (
  SELECT land_symbol AS symbol, snapshot_date, data_str, meta_symbol,
         CASE WHEN d IS NULL THEN 'bad_date'
              WHEN o IS NULL OR h IS NULL OR l IS NULL OR c IS NULL OR v IS NULL THEN 'missing_value'
              WHEN l > h OR o < l OR o > h OR c < l OR c > h THEN 'price_order' END AS reason
  FROM typed
) WHERE reason IS NOT NULL
"""

QUOTE_SOURCE_VOLUME_SQL = f"""
WITH {_RESPONSES},
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY upper(trim(symbol)) ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM classified WHERE snapshot_date = DATE '2025-03-30'
  ) WHERE rn = 1
)
SELECT DATE '2025-03-30' AS data_referencia, 'api_acoes' AS fonte,
       CAST(coalesce(sum(CASE WHEN status = 'ok' THEN
         len(list_distinct(json_keys(json_extract(body, '$."Time Series (Daily)"')))) END), 0) AS BIGINT)
         AS volumetria_registros
FROM cur
HAVING count(CASE WHEN status IN ('invalid', 'error') THEN 1 END) = 0
"""

SOURCE_VOLUME_HISTORY_SQL = f"""
WITH {_RESPONSES},
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date, upper(trim(symbol))
                                 ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM classified
  ) WHERE rn = 1
),
api AS (
  SELECT snapshot_date AS data_referencia, 'api_acoes' AS fonte,
         count(CASE WHEN status IN ('invalid', 'error') THEN 1 END) > 0 AS failed,
         coalesce(sum(CASE WHEN status = 'ok' THEN
           len(list_distinct(json_keys(json_extract(body, '$."Time Series (Daily)"')))) END), 0) AS n
  FROM cur GROUP BY snapshot_date
),
news AS (
  SELECT export_date AS data_referencia, 'mongodb_noticias' AS fonte, false AS failed, count(*) AS n
  FROM (SELECT DISTINCT export_id, position, export_date FROM news_exports) GROUP BY export_date
)
SELECT data_referencia, fonte, CAST(CASE WHEN failed THEN NULL ELSE n END AS BIGINT) AS volumetria_registros, failed
FROM api
UNION ALL
SELECT data_referencia, fonte, CAST(n AS BIGINT), failed FROM news
"""

SOURCE_VOLUME_ANOMALIES_SQL = """
WITH c AS (
  SELECT fonte, data_referencia, max(volumetria_registros) AS volumetria_registros
  FROM volume_metrics GROUP BY ALL
),
m AS (
  SELECT *, avg(volumetria_registros) OVER (PARTITION BY fonte ORDER BY data_referencia
                                            ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS trailing_mean
  FROM c
)
SELECT fonte, data_referencia, volumetria_registros, trailing_mean,
       CASE WHEN volumetria_registros = 0 THEN 'zero'
            WHEN trailing_mean IS NOT NULL AND abs(volumetria_registros - trailing_mean) > 0.5 * trailing_mean
              THEN 'far' END AS flag
FROM m
"""

NEWS_SOURCE_VOLUME_SQL = """
SELECT DATE '2025-03-30' AS data_referencia, 'mongodb_noticias' AS fonte,
       CAST(count(*) AS BIGINT) AS volumetria_registros
FROM news_documents
"""

SCAN_NEWS_COLLECTION_SQL = """
SELECT _id, titulo, link, categoria, fonte, data_coleta FROM news_documents
"""

# -- news --------------------------------------------------------------------------

_INSTANT = ("CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"
            "(\\.[0-9]{{1,6}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN try_cast({c} AS TIMESTAMPTZ) END")


def _json_text(path: str) -> str:
    return f"CASE WHEN is_obj THEN json_extract_string(doc, '{path}') END"


def _silver_news(where: str = "true") -> str:
    return f"""
exports AS (
  SELECT DISTINCT export_id, export_date, position, doc FROM news_exports WHERE {where}
),
docs AS (
  SELECT *, coalesce(json_valid(doc) AND json_type(doc) = 'OBJECT', false) AS is_obj FROM exports
),
silver_news AS (
  SELECT export_id, export_date, position,
         {_json_text('$._id."$oid"')} AS noticias_id,
         {_json_text('$.titulo')} AS titulo_noticia,
         {_json_text('$.link')} AS link_noticia,
         {_json_text('$.categoria')} AS categoria_noticia,
         {_json_text('$.fonte')} AS fonte_noticia,
         {_INSTANT.format(c=_json_text('$.data_coleta."$date"'))} AS data_coleta
  FROM docs
),
silver AS (
  SELECT *, strftime(data_coleta AT TIME ZONE 'UTC', '%Y-%m-%d') AS data_particao FROM silver_news
)"""


_SILVER_NEWS = _silver_news()

_NEWS_COLS = ("noticias_id, titulo_noticia, link_noticia, categoria_noticia, fonte_noticia, "
              "data_coleta, data_particao")

SILVER_NEWS_SQL = f"""
WITH {_SILVER_NEWS}
SELECT {_NEWS_COLS} FROM silver
"""

DAILY_NEWS_COUNTS_SQL = f"""
WITH {_SILVER_NEWS}
SELECT data_particao, categoria_noticia, count(*) AS total_noticias FROM silver GROUP BY ALL
"""

FIRST_SIGHTING_NEWS_BY_ID_SQL = f"""
WITH {_SILVER_NEWS}
SELECT {_NEWS_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY noticias_id ORDER BY export_date, export_id, position) AS rn
  FROM silver WHERE noticias_id IS NOT NULL
) WHERE rn = 1
"""

_BY_LINK = f"""
by_link AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY link_noticia
                                 ORDER BY export_date, data_coleta NULLS LAST, export_id, position) AS rn
    FROM silver WHERE link_noticia IS NOT NULL
  ) WHERE rn = 1
)"""

FIRST_SIGHTING_NEWS_BY_LINK_SQL = f"""
WITH {_SILVER_NEWS}, {_BY_LINK}
SELECT {_NEWS_COLS} FROM by_link
"""

DAILY_NEWS_COUNTS_DEDUP_SQL = f"""
WITH {_SILVER_NEWS}, {_BY_LINK}
SELECT data_particao, categoria_noticia, count(*) AS total_noticias FROM by_link GROUP BY ALL
"""

NEWS_EXPORT_REPEATS_SQL = f"""
WITH {_SILVER_NEWS}
SELECT link_noticia, count(*) AS n_rows, count(DISTINCT noticias_id) AS n_ids,
       count(DISTINCT export_id) AS n_exports, min(data_coleta) AS first_collected,
       max(data_coleta) AS last_collected
FROM silver WHERE link_noticia IS NOT NULL GROUP BY link_noticia
"""

PARSE_INSTANTS_SQL = f"""
WITH raw AS (
  SELECT DISTINCT json_extract_string(doc, '$.data_coleta."$date"') AS raw
  FROM news_exports
  WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'
    AND json_type(doc, '$.data_coleta."$date"') = 'VARCHAR'
)
SELECT raw, {_INSTANT.format(c='raw')} AS ts,
       strftime({_INSTANT.format(c='raw')} AT TIME ZONE 'UTC', '%Y-%m-%d') AS day_key
FROM raw
"""

QUARANTINE_BAD_EXPORTS_SQL = f"""
WITH exports AS (SELECT DISTINCT export_id, export_date, position, doc FROM news_exports),
checked AS (
  SELECT *,
    CASE
      WHEN NOT coalesce(json_valid(doc) AND json_type(doc) = 'OBJECT', false) THEN 'not_json'
      WHEN coalesce(json_type(doc, '$._id."$oid"'), '') <> 'VARCHAR' THEN 'no_id'
      WHEN coalesce(json_type(doc, '$.data_coleta."$date"'), '') <> 'VARCHAR'
        OR {_INSTANT.format(c="json_extract_string(doc, '$.data_coleta.\"$date\"')")} IS NULL THEN 'bad_time'
    END AS reason
  FROM exports
)
SELECT export_id, export_date, position, reason, doc FROM checked WHERE reason IS NOT NULL
"""

# -- lake writes, read back --------------------------------------------------------

LAND_QUOTE_RESPONSES_SQL = f"""
WITH {_LANDED}
SELECT land_symbol AS symbol, snapshot_date, response_id, status, body FROM landed
"""

SCAN_QUOTE_RESPONSES_SQL = f"""
WITH {_LANDED}
SELECT land_symbol AS symbol, snapshot_date, body FROM landed
"""

READ_BRONZE_QUOTES_SQL = f"""
WITH {_LANDED}, {_entries("landed")}
SELECT l.land_symbol AS symbol, l.snapshot_date,
       json_extract_string(l.body, '$."Meta Data"."2. Symbol"') AS meta_symbol,
       CASE WHEN l.status = 'ok' THEN CAST(count(e.data_str) AS INTEGER) END AS series_size,
       CASE WHEN l.status = 'ok' THEN CAST(count(CASE WHEN e.bar_type = 'NULL' THEN 1 END) AS INTEGER) END
         AS null_bars,
       false AS corrupt
FROM landed l LEFT JOIN entries e ON e.response_id = l.response_id
GROUP BY l.land_symbol, l.snapshot_date, l.body, l.status
"""

READ_BRONZE_NEWS_SQL = """
WITH exports AS (SELECT DISTINCT export_id, export_date, position, doc FROM news_exports),
docs AS (SELECT *, coalesce(json_valid(doc) AND json_type(doc) = 'OBJECT', false) AS is_obj FROM exports)
SELECT export_date,
       CASE WHEN is_obj THEN json_extract_string(doc, '$._id."$oid"') END AS oid,
       CASE WHEN is_obj THEN json_extract_string(doc, '$.titulo') END AS titulo,
       CASE WHEN is_obj THEN json_extract_string(doc, '$.link') END AS link,
       CASE WHEN is_obj THEN json_extract_string(doc, '$.categoria') END AS categoria,
       CASE WHEN is_obj THEN json_extract_string(doc, '$.fonte') END AS fonte,
       CASE WHEN is_obj THEN json_extract_string(doc, '$.data_coleta."$date"') END AS date_text,
       CASE WHEN NOT is_obj THEN doc END AS corrupt_record
FROM docs
"""

EXPORT_NEWS_TO_BRONZE_SQL = """
SELECT DATE '2025-03-31' AS export_date, {'$oid': _id} AS _id, titulo, link, categoria, fonte,
       {'$date': strftime(data_coleta AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ')} AS data_coleta
FROM news_documents
"""

EXTENDED_JSON_ROUND_TRIP_SQL = """
SELECT _id, titulo, link, categoria, fonte, data_coleta FROM news_documents
"""

READ_SILVER_RANGE_SQL = f"""
WITH {_SILVER}
SELECT {_SILVER_COLS} FROM silver
WHERE data_referencia BETWEEN DATE '2024-12-23' AND DATE '2025-01-05'
"""

RUN_DAILY_LOAD_SQL = f"""
WITH {_silver_news("export_date < DATE '2025-03-31'")},
today AS (
  SELECT categoria AS categoria_noticia,
         strftime(data_coleta AT TIME ZONE 'UTC', '%Y-%m-%d') AS data_particao
  FROM news_documents
),
all_rows AS (
  SELECT data_particao, categoria_noticia FROM silver
  UNION ALL SELECT data_particao, categoria_noticia FROM today
)
SELECT data_particao, categoria_noticia, count(*) AS total_noticias FROM all_rows GROUP BY ALL
"""

RECORD_SOURCE_VOLUMES_SQL = f"""
SELECT * FROM ({QUOTE_SOURCE_VOLUME_SQL})
UNION ALL
SELECT * FROM ({NEWS_SOURCE_VOLUME_SQL})
"""

APPEND_VOLUME_METRICS_SQL = f"""
SELECT data_referencia, fonte, volumetria_registros FROM volume_metrics
UNION ALL
SELECT * FROM ({RECORD_SOURCE_VOLUMES_SQL})
"""

TRANSFORM_BRONZE_TO_GOLD_SQL = WEEKLY_QUOTE_SUMMARY_SQL

DAILY_QUOTE_RETURNS_SQL = f"""
WITH {_LATEST},
days AS (SELECT * FROM latest WHERE close IS NOT NULL AND data_referencia IS NOT NULL),
prev AS (
  SELECT symbol, data_referencia, close,
         lag(data_referencia) OVER w AS previous_day, lag(close) OVER w AS previous_close
  FROM days WINDOW w AS (PARTITION BY symbol ORDER BY data_referencia)
)
SELECT symbol, data_referencia, previous_day, close, previous_close,
       CASE WHEN previous_close <> 0 THEN close / previous_close - 1 END AS daily_return
FROM prev
"""

SYMBOL_COVERAGE_SQL = f"""
WITH {_LATEST},
r AS (
  SELECT symbol, count(*) AS silver_rows, count(DISTINCT response_id) AS snapshots,
         max(snapshot_date) AS last_snapshot
  FROM silver GROUP BY symbol
),
d AS (
  SELECT symbol, count(*) AS trading_days, min(data_referencia) AS first_day, max(data_referencia) AS last_day
  FROM latest WHERE data_referencia IS NOT NULL GROUP BY symbol
)
SELECT r.symbol, coalesce(d.trading_days, 0) AS trading_days, d.first_day, d.last_day,
       r.snapshots, r.last_snapshot, r.silver_rows
FROM r LEFT JOIN d ON r.symbol IS NOT DISTINCT FROM d.symbol
"""

WEEKLY_EXCHANGE_ACTIVITY_SQL = f"""
WITH {_LATEST}
SELECT nullif(regexp_extract(symbol, '\\.([A-Za-z0-9]+)$', 1), '') AS exchange,
       CAST(year(data_referencia) AS INTEGER) AS ano, CAST(weekofyear(data_referencia) AS INTEGER) AS semana,
       count(DISTINCT symbol) AS symbols, count(*) AS trading_rows,
       CAST(sum(volume) AS BIGINT) AS volume_total
FROM latest WHERE data_referencia IS NOT NULL
GROUP BY ALL
"""

# -- by query name -----------------------------------------------------------------

BY_QUERY = {
    "classify_quote_responses": CLASSIFY_QUOTE_RESPONSES_SQL,
    "response_policy": RESPONSE_POLICY_SQL,
    "parse_quote_payload": PARSE_QUOTE_PAYLOAD_SQL,
    "unpivot_series": UNPIVOT_SERIES_SQL,
    "silver_quotes": SILVER_QUOTES_SQL,
    "weekly_quote_summary": WEEKLY_QUOTE_SUMMARY_SQL,
    "weekly_quote_summary_iso_week": WEEKLY_QUOTE_SUMMARY_ISO_WEEK_SQL,
    "weekly_quote_summary_latest": WEEKLY_QUOTE_SUMMARY_LATEST_SQL,
    "weekly_quote_summary_corrected": WEEKLY_QUOTE_SUMMARY_CORRECTED_SQL,
    "latest_snapshot_quotes": LATEST_SNAPSHOT_QUOTES_SQL,
    "week_keys": WEEK_KEYS_SQL,
    "parse_numbers": PARSE_NUMBERS_SQL,
    "parse_days": PARSE_DAYS_SQL,
    "snapshot_overlap": SNAPSHOT_OVERLAP_SQL,
    "restated_quote_bars": RESTATED_QUOTE_BARS_SQL,
    "lake_volume_counts": LAKE_VOLUME_COUNTS_SQL,
    "failed_landing_days": FAILED_LANDING_DAYS_SQL,
    "symbol_mismatch_responses": SYMBOL_MISMATCH_RESPONSES_SQL,
    "invalid_quote_bars": INVALID_QUOTE_BARS_SQL,
    "scan_news_collection": SCAN_NEWS_COLLECTION_SQL,
    "silver_news": SILVER_NEWS_SQL,
    "daily_news_counts": DAILY_NEWS_COUNTS_SQL,
    "first_sighting_news_by_id": FIRST_SIGHTING_NEWS_BY_ID_SQL,
    "first_sighting_news_by_link": FIRST_SIGHTING_NEWS_BY_LINK_SQL,
    "daily_news_counts_dedup": DAILY_NEWS_COUNTS_DEDUP_SQL,
    "news_export_repeats": NEWS_EXPORT_REPEATS_SQL,
    "parse_instants": PARSE_INSTANTS_SQL,
    "land_quote_responses": LAND_QUOTE_RESPONSES_SQL,
    "scan_quote_responses": SCAN_QUOTE_RESPONSES_SQL,
    "read_bronze_quotes": READ_BRONZE_QUOTES_SQL,
    "read_bronze_news": READ_BRONZE_NEWS_SQL,
    "export_news_to_bronze": EXPORT_NEWS_TO_BRONZE_SQL,
    "extended_json_round_trip": EXTENDED_JSON_ROUND_TRIP_SQL,
    "read_silver_range": READ_SILVER_RANGE_SQL,
    "run_daily_load": RUN_DAILY_LOAD_SQL,
    "record_source_volumes": RECORD_SOURCE_VOLUMES_SQL,
    "append_volume_metrics": APPEND_VOLUME_METRICS_SQL,
    "transform_bronze_to_gold": TRANSFORM_BRONZE_TO_GOLD_SQL,
    "daily_quote_returns": DAILY_QUOTE_RETURNS_SQL,
    "symbol_coverage": SYMBOL_COVERAGE_SQL,
    "weekly_exchange_activity": WEEKLY_EXCHANGE_ACTIVITY_SQL,
}
