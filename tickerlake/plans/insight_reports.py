"""Reports that need more than the lake's usual cleaning and counting, each with
its statement in DuckDB SQL where the result can be stated that way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.numbers import read_price, read_volume, settle_price
from tickerlake.functions.parsing import parse_day
from tickerlake.operators import headlines, link_sketches, market_risk
from tickerlake.operators import quotes as Q
from tickerlake.plans import news_reports, quote_reports
from tickerlake.plans.reference_sql import _BY_LINK, _DAY, _LANDED, _LATEST, _SILVER_NEWS, _entries
from tickerlake.session import run_folder


def symbol_market_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility, beta and correlation with the market per symbol."""
    return market_risk.symbol_market_risk(quote_reports.latest_snapshot_quotes(spark, data_dir))


SYMBOL_MARKET_RISK_SQL = f"""
WITH {_LATEST},
quotes AS (SELECT symbol, data_referencia AS day, close FROM latest WHERE data_referencia IS NOT NULL AND close > 0),
calendar AS (SELECT day, row_number() OVER (ORDER BY day) AS k FROM (SELECT DISTINCT day FROM quotes)),
numbered AS (SELECT symbol, k, close FROM quotes JOIN calendar USING (day)),
returns AS (
  SELECT a.symbol, a.k, a.close / b.close - 1 AS r FROM numbered a JOIN numbered b ON a.symbol IS NOT DISTINCT FROM b.symbol AND a.k = b.k + 1
),
both_returns AS (SELECT *, avg(r) OVER (PARTITION BY k) AS m FROM returns)
SELECT symbol, count(*), stddev_samp(r), covar_samp(r, m) / nullif(var_samp(m), 0), covar_samp(r, m) / nullif(stddev_samp(m) * stddev_samp(r), 0)
FROM both_returns GROUP BY symbol
"""


def correct_quote_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily quotes with decimal commas and abbreviated volumes read as meant.

    The bars are those behind the latest snapshots.  A price in doubt follows the
    bar's other prices.
    """
    landed = quote_reports.landed_bodies(spark, data_dir)
    bars = Q.drop_missing_days(Q.series_entries(landed, keep=("snapshot_date", "response_id")))
    texts = F.struct(*[F.col("bar")[key].alias(name) for name, key in Q.BAR_FIELDS])
    latest = bars.groupBy(F.col("meta_symbol").alias("symbol"), parse_day("data_str").alias("data_referencia")).agg(
        F.max_by(texts, F.struct("snapshot_date", "response_id")).alias("texts")
    )
    names = [name for name, _ in Q.BAR_FIELDS[:4]]
    read = latest.select("symbol", "data_referencia", *[read_price(F.col("texts")[n]).alias(n) for n in names], read_volume(F.col("texts.volume")).alias("volume"))
    settled = [settle_price(F.col(n), F.array(*[o for o in names if o != n])).alias(n) for n in names]
    return read.select("symbol", "data_referencia", *settled, "volume")


CORRECT_QUOTE_NUMBERS_SQL = f"""
WITH {_LANDED}, {_entries("landed")},
bars AS (
  SELECT meta_symbol AS symbol, {_DAY.format(c="data_str")} AS day, bar FROM entries WHERE bar_type <> 'NULL'
  QUALIFY row_number() OVER (PARTITION BY meta_symbol, day ORDER BY snapshot_date DESC, response_id DESC) = 1
),
texts AS (
  SELECT symbol, day, f.k, json_extract_string(bar, '$."' || f.name || '"') AS raw, regexp_replace(raw, '[^0-9.,]', '', 'g') AS t,
         upper(right(raw, 1)) AS unit, regexp_matches(t, '^[0-9]*[.,][0-9]{{3}}$') AS doubt,
         length(t) - length(replace(t, '.', '')) AS points, length(t) - length(replace(t, ',', '')) AS commas
  FROM bars, (VALUES (1, '1. open'), (2, '2. high'), (3, '3. low'), (4, '4. close'), (5, '5. volume')) f(k, name)
),
numbers AS (
  SELECT *, try_cast(CASE WHEN points > 0 AND commas > 0 AND regexp_matches(t, ',[0-9]*$') THEN replace(replace(t, '.', ''), ',', '.')
                          WHEN points > 0 AND commas > 0 THEN replace(t, ',', '')
                          WHEN points + commas > 1 THEN regexp_replace(t, '[.,]', '', 'g') ELSE replace(t, ',', '.') END AS DOUBLE) AS v,
         try_cast(regexp_replace(t, '[.,]', '', 'g') AS DOUBLE) AS whole
  FROM texts
),
near AS (
  SELECT n.*, (SELECT o.v FROM numbers o WHERE o.symbol IS NOT DISTINCT FROM n.symbol AND o.day IS NOT DISTINCT FROM n.day
               AND o.k < 5 AND o.k <> n.k AND NOT o.doubt AND o.v > 0 ORDER BY o.k LIMIT 1) AS ref
  FROM numbers n
),
settled AS (
  SELECT symbol, day, k, CASE
    WHEN k = 5 AND unit IN ('K', 'M', 'B') THEN round(v * CASE unit WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 ELSE 1e9 END)
    WHEN k = 5 AND doubt THEN whole WHEN k = 5 THEN round(v)
    WHEN doubt AND v > 0 AND abs(ln(whole / ref)) < abs(ln(v / ref)) THEN whole ELSE v END AS v
  FROM near
)
SELECT symbol, day, max(v) FILTER (k = 1), max(v) FILTER (k = 2), max(v) FILTER (k = 3), max(v) FILTER (k = 4), CAST(max(v) FILTER (k = 5) AS BIGINT)
FROM settled GROUP BY symbol, day
"""


def headline_word_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each week's headlines beside what the weeks before let expect."""
    return headlines.headline_word_trends(news_reports.first_sighting_news_by_link(spark, data_dir))


HEADLINE_WORD_TRENDS_SQL = rf"""
WITH {_SILVER_NEWS}, {_BY_LINK},
news AS (
  SELECT link_noticia, date_trunc('week', CAST(data_particao AS DATE)) AS week, titulo_noticia FROM by_link
  WHERE data_particao IS NOT NULL AND titulo_noticia IS NOT NULL
),
weeks AS (SELECT week, count(*) AS n FROM news GROUP BY week),
words AS (SELECT DISTINCT link_noticia, week, nfc_normalize(lower(unnest(regexp_extract_all(titulo_noticia, '[\p{{L}}\p{{M}}\p{{Nd}}]+')))) AS word FROM news),
counts AS (SELECT week, word, count(*) AS n FROM words GROUP BY week, word)
SELECT CAST(c.week AS DATE), word, c.n,
       w.n * coalesce((SELECT sum(b.n) FROM counts b WHERE b.word = c.word AND b.week BETWEEN c.week - INTERVAL 28 DAY AND c.week - INTERVAL 7 DAY), 0)
           / (SELECT sum(b.n) FROM weeks b WHERE b.week BETWEEN c.week - INTERVAL 28 DAY AND c.week - INTERVAL 7 DAY)
FROM counts c JOIN weeks w USING (week)
"""


def distinct_links_by_period(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Estimated distinct articles of every span of months.

    One sketch per day is stored; the spans are answered from the stored sketches.
    """
    stored = f"{root or run_folder(spark, 'link-sketches')}/metadata/link_sketches"
    link_sketches.daily_link_sketches(news_reports.silver_with_lineage(spark, data_dir)).write.mode("overwrite").parquet(stored)
    return link_sketches.distinct_links_by_period(spark.read.parquet(stored))


BY_QUERY = {
    "symbol_market_risk": SYMBOL_MARKET_RISK_SQL,
    "correct_quote_numbers": CORRECT_QUOTE_NUMBERS_SQL,
    "headline_word_trends": HEADLINE_WORD_TRENDS_SQL,
}
