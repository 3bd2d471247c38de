"""Reference SQL (DuckDB dialect) for ``history_reports``, over the raw tables."""

from tickerlake.plans.reference_sql import _LATEST, _SILVER, FIRST_SIGHTING_NEWS_BY_LINK_SQL, LAKE_VOLUME_COUNTS_SQL

PRICE_TRENDS_SQL = f"""
WITH {_LATEST}
SELECT symbol, data_referencia, close,
       CASE WHEN count(*) OVER w = 20 THEN avg(close) OVER w END AS mean_close,
       max(close) OVER h AS peak_close, close / nullif(max(close) OVER h, 0) - 1 AS drawdown
FROM latest WHERE data_referencia IS NOT NULL AND close IS NOT NULL
WINDOW w AS (PARTITION BY symbol ORDER BY data_referencia ROWS 19 PRECEDING),
       h AS (PARTITION BY symbol ORDER BY data_referencia)
"""

QUOTE_BAR_HISTORY_SQL = f"""
WITH {_SILVER},
bars AS (
  SELECT symbol, data_referencia, snapshot_date, open, high, low, close, volume FROM silver
  WHERE data_referencia IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, data_referencia, snapshot_date ORDER BY response_id DESC) = 1
),
starts AS (
  SELECT *, row_number() OVER w = 1
         OR open IS DISTINCT FROM lag(open) OVER w OR high IS DISTINCT FROM lag(high) OVER w
         OR low IS DISTINCT FROM lag(low) OVER w OR close IS DISTINCT FROM lag(close) OVER w
         OR volume IS DISTINCT FROM lag(volume) OVER w AS is_start
  FROM bars WINDOW w AS (PARTITION BY symbol, data_referencia ORDER BY snapshot_date)
)
SELECT symbol, data_referencia, open, high, low, close, volume, snapshot_date AS valid_from,
       lead(snapshot_date) OVER (PARTITION BY symbol, data_referencia ORDER BY snapshot_date) AS valid_to
FROM starts WHERE is_start
"""

_ALL_CALLS = _SILVER.replace("FROM quote_responses", "FROM (FROM quote_responses UNION ALL FROM quote_refetches)")

APPLY_QUOTE_REFETCHES_SQL = f"""
SELECT coalesce(o.symbol, n.symbol), coalesce(o.data_referencia, n.data_referencia),
       CASE WHEN o.found IS NULL THEN 'filled' WHEN n.found IS NULL THEN 'lost' ELSE 'changed' END, o.close, n.close
FROM (WITH {_LATEST} SELECT *, true AS found FROM latest WHERE data_referencia IS NOT NULL) o
FULL JOIN (WITH {_LATEST.replace("FROM quote_responses", "FROM (FROM quote_responses UNION ALL FROM quote_refetches)")}
           SELECT *, true AS found FROM latest WHERE data_referencia IS NOT NULL) n
ON o.symbol IS NOT DISTINCT FROM n.symbol AND o.data_referencia = n.data_referencia
WHERE (o.found, o.open, o.high, o.low, o.close, o.volume) IS DISTINCT FROM (n.found, n.open, n.high, n.low, n.close, n.volume)
"""

QUOTE_GAPS_SQL = f"""
WITH {_ALL_CALLS},
dated AS (SELECT symbol, data_referencia, snapshot_date, response_id FROM silver WHERE data_referencia IS NOT NULL),
latest AS (
  SELECT DISTINCT symbol, snapshot_date, response_id FROM dated
  QUALIFY rank() OVER (PARTITION BY symbol ORDER BY snapshot_date DESC, response_id DESC) = 1
),
latest_days AS (
  SELECT d.* FROM dated d JOIN latest l
  ON d.symbol IS NOT DISTINCT FROM l.symbol AND d.response_id = l.response_id AND d.snapshot_date = l.snapshot_date
),
spans AS (SELECT symbol, snapshot_date, min(data_referencia) AS lo, max(data_referencia) AS hi FROM latest_days GROUP BY ALL)
SELECT d.symbol, d.data_referencia, any_value(s.snapshot_date) AS latest_snapshot, max(d.snapshot_date) AS last_held,
       CASE WHEN d.data_referencia < any_value(s.lo) THEN 'before' WHEN d.data_referencia > any_value(s.hi) THEN 'after' ELSE 'inside' END AS place
FROM dated d JOIN spans s ON d.symbol IS NOT DISTINCT FROM s.symbol
WHERE NOT EXISTS (
  FROM latest_days l WHERE l.symbol IS NOT DISTINCT FROM d.symbol AND l.data_referencia = d.data_referencia)
GROUP BY d.symbol, d.data_referencia
"""

PLAN_QUOTE_BACKFILL_SQL = f"""
WITH {_SILVER},
held AS (SELECT DISTINCT symbol, data_referencia AS day FROM silver WHERE data_referencia IS NOT NULL),
market AS (SELECT day, row_number() OVER (ORDER BY day) AS k FROM (SELECT DISTINCT day FROM held)),
missing AS (
  SELECT f.symbol, m.day, m.k
  FROM (SELECT symbol, min(day) AS first_day FROM held GROUP BY symbol) f JOIN market m ON m.day > f.first_day
  WHERE NOT EXISTS (FROM held h WHERE h.symbol IS NOT DISTINCT FROM f.symbol AND h.day = m.day)
),
runs AS (SELECT *, k - row_number() OVER (PARTITION BY symbol ORDER BY day) AS run FROM missing)
SELECT symbol, min(day) AS first_missing, max(day) AS last_missing, count(*) AS missing_days,
       min(k) <= (SELECT count(*) FROM market) - 100 AS needs_full
FROM runs GROUP BY symbol, run
"""

CATEGORY_SHARE_PER_WEEK_SQL = f"""
WITH counts AS (
  SELECT CAST(date_trunc('week', CAST(data_particao AS DATE)) AS DATE) AS semana_inicio, categoria_noticia, count(*) AS total_noticias
  FROM ({FIRST_SIGHTING_NEWS_BY_LINK_SQL}) GROUP BY ALL
)
SELECT *, total_noticias / sum(total_noticias) OVER (PARTITION BY semana_inicio) AS share FROM counts
"""

MARKET_DAYS_WITH_NEWS_SQL = f"""
WITH {_LATEST},
quotes AS (
  SELECT data_referencia AS day, close, lag(close) OVER (PARTITION BY symbol ORDER BY data_referencia) AS before
  FROM latest WHERE data_referencia IS NOT NULL AND close IS NOT NULL
),
moves AS (
  SELECT day, count(CASE WHEN close > before THEN 1 END) AS up, count(CASE WHEN close < before THEN 1 END) AS down,
         median(close / nullif(before, 0) - 1) AS mid
  FROM quotes GROUP BY day
),
articles AS (
  SELECT (SELECT min(day) FROM moves WHERE day >= CAST(n.data_particao AS DATE)) AS day
  FROM ({FIRST_SIGHTING_NEWS_BY_LINK_SQL}) n
)
SELECT day, (SELECT count(*) FROM articles a WHERE a.day = m.day), up, down, mid FROM moves m
UNION ALL
SELECT NULL, count(*), 0, 0, NULL FROM articles WHERE day IS NULL HAVING count(*) > 0
"""

CHECK_LAKE_AGAINST_SOURCES_SQL = f"""
WITH counts AS (
  SELECT fonte, data_referencia, max(volumetria_registros) AS source_rows FROM volume_metrics GROUP BY ALL
),
lake AS (
  SELECT 'api_acoes' AS fonte, snapshot_date AS day, date_keys AS n FROM ({LAKE_VOLUME_COUNTS_SQL})
  UNION ALL
  SELECT 'mongodb_noticias', export_date, count(DISTINCT (export_id, position)) FROM news_exports GROUP BY export_date
),
compared AS (
  SELECT c.*, CASE WHEN c.fonte IN ('api_acoes', 'mongodb_noticias') THEN coalesce(l.n, 0) END AS lake_rows
  FROM counts c LEFT JOIN lake l ON l.fonte = c.fonte AND l.day = c.data_referencia
)
SELECT *, lake_rows - source_rows AS difference FROM compared
"""

BY_QUERY = {
    "apply_quote_refetches": APPLY_QUOTE_REFETCHES_SQL,
    "price_trends": PRICE_TRENDS_SQL,
    "quote_bar_history": QUOTE_BAR_HISTORY_SQL,
    "quote_gaps": QUOTE_GAPS_SQL,
    "plan_quote_backfill": PLAN_QUOTE_BACKFILL_SQL,
    "category_share_per_week": CATEGORY_SHARE_PER_WEEK_SQL,
    "market_days_with_news": MARKET_DAYS_WITH_NEWS_SQL,
    "check_lake_against_sources": CHECK_LAKE_AGAINST_SOURCES_SQL,
}
