"""Corrected numbers, market risk, headline words, link sketches, idle link
parameters, level shifts and refetched quotes, on invented rows and the test tables."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
import statistics

import pytest
from pyspark.sql import functions as F

from tests.compare import duck, duck_rows, spark_rows
from tests.conftest import data_root
from tickerlake.functions.numbers import read_price, read_volume, settle_price
from tickerlake.operators.headlines import headline_word_trends
from tickerlake.operators.level_shifts import level_shifts, run_starts
from tickerlake.operators.market_risk import symbol_market_risk
from tickerlake.operators.same_links import idle_parameters, merge_links
from tickerlake.plans import history_sql, insight_reports, lake_jobs
from tickerlake.plans.reference_sql import _SILVER_NEWS


@pytest.mark.parametrize("folder", ("sf0.001", "odd"))
@pytest.mark.parametrize("name", sorted(insight_reports.BY_QUERY))
def test_reports_match_reference_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    assert spark_rows(getattr(insight_reports, name)(spark, path)) == duck_rows(duck(path), insight_reports.BY_QUERY[name])


@pytest.mark.parametrize("folder", ("sf0.001", "odd"))
def test_refetches_match_reference_sql(spark, folder):
    path = os.path.join(data_root(), folder)
    assert spark_rows(lake_jobs.apply_quote_refetches(spark, path)) == duck_rows(duck(path), history_sql.APPLY_QUOTE_REFETCHES_SQL)


@pytest.mark.parametrize("folder", ("sf0.01", "odd"))
def test_distinct_links_of_every_span_within_error(spark, folder):
    path = os.path.join(data_root(), folder)
    exact = duck(path).execute(f"""
        WITH {_SILVER_NEWS}, links AS (
          SELECT date_trunc('month', CAST(data_particao AS DATE)) AS month, link_noticia FROM silver WHERE data_particao IS NOT NULL AND link_noticia IS NOT NULL
        ), months AS (SELECT DISTINCT month FROM links)
        SELECT CAST(a.month AS DATE), CAST(b.month AS DATE), count(DISTINCT link_noticia)
        FROM months a JOIN months b ON a.month <= b.month JOIN links l ON l.month BETWEEN a.month AND b.month GROUP BY ALL""").fetchall()
    got = {(r.first_month, r.last_month): r.approx_links for r in insight_reports.distinct_links_by_period(spark, path).collect()}
    assert set(got) == {(a, b) for a, b, _ in exact}
    assert all(abs(got[a, b] - n) <= max(2, 0.05 * n) for a, b, n in exact)


def test_numbers_in_either_style(spark):
    prices = {"15,3542": 15.3542, "1.234,5": 1234.5, "1,234.5": 1234.5, "1,234,567": 1234567.0, "-5.25": 5.25, "12,345": 12.345, "": None, ".": None,
              "N/A": None, "1.2.3,4,5": None, "9" * 400: None, None: None, "0,000": 0.0}
    table = spark.createDataFrame([(t,) for t in prices], "t string")
    assert {r.t: r.v for r in table.select("t", read_price(F.col("t"))["value"].alias("v")).collect()} == prices
    volumes = {"12.3K": 12300, "1,5m": 1500000, "2B": 2000000000, "1.0005K": 1001, "1.234": 1234, "1.234K": 1234, "1,234,567": 1234567, "7.5": 8, "K": None, "": None, "9" * 30: None, None: None}
    table = spark.createDataFrame([(t,) for t in volumes], "t string")
    assert {r.t: r.v for r in table.select("t", read_volume(F.col("t")).alias("v")).collect()} == volumes
    # The first other price that is sure decides.
    rows = [("15,354", "1,2", "16000", 15.354), ("15,354", "16000", "1,2", 15354.0), ("15,354", "16,000", None, 15.354), ("0,000", "3", "3", 0.0), ("15,354", "0", "14000.5", 15354.0)]
    table = spark.createDataFrame(rows, "a string, b string, c string, expected double")
    read = [read_price(F.col(c)) for c in "abc"]
    assert [r.v == r.expected for r in table.select("expected", settle_price(read[0], F.array(*read[1:])).alias("v")).collect()] == [True] * len(rows)


def test_market_risk_ignores_gaps_and_scale(spark):
    day = dt.date(2024, 1, 1)
    closes = {"A": [10, 11, 12, 9, 10], "B": [20, 22, 24, 18, 20], "C": [5, None, 6, 7, None], None: [1, 1, 1, 1, 1], "D": [3, None, 4, None, 5]}
    rows = [(s, day + dt.timedelta(k), float(c)) for s, cs in closes.items() for k, c in enumerate(cs) if c]
    quotes = spark.createDataFrame([*rows, ("A", None, 1.0)], "symbol string, data_referencia date, close double")
    got = {r.symbol: r for r in symbol_market_risk(quotes).collect()}
    assert set(got) == {"A", "B", "C", None} and got["C"].n_returns == 1 and got["C"].volatility is None and got["C"].beta is None
    assert got["A"].beta == pytest.approx(got["B"].beta) and got[None].beta == 0 and got[None].correlation is None
    assert symbol_market_risk(quotes.limit(0)).count() == 0


def test_headline_words_count_once_per_article(spark):
    # The second headline writes its accent as a mark of its own.
    rows = [("2024-01-01", "Ação ação sobe"), ("2024-01-08", "Ação cai 3%"), ("2024-01-09", "sobe"), ("2024-03-04", "sobe"), (None, "sobe"), ("2024-01-01", None), ("2024-01-02", "...")]
    got = {(str(r.semana_inicio), r.palavra): (r.total_noticias, r.expected) for r in headline_word_trends(spark.createDataFrame(rows, "data_particao string, titulo_noticia string")).collect()}
    assert got == {
        ("2024-01-01", "ação"): (1, None), ("2024-01-01", "sobe"): (1, None), ("2024-01-08", "ação"): (1, 1.0),
        ("2024-01-08", "cai"): (1, 0.0), ("2024-01-08", "3"): (1, 0.0), ("2024-01-08", "sobe"): (1, 1.0), ("2024-03-04", "sobe"): (1, None),
    }


def test_tracking_parameters_merge_and_paging_does_not(spark):
    rows = [(f"https://s.example/{a}?page={p}&from={f}", f"{a} {p}") for a in "xy" for p in (1, 2) for f in ("mail", "home", "home")]
    rows += [("https://s.example/z", "z"), ("https://t.example/x?from=1", "one"), ("https://t.example/x?from=2", "two"), ("no site", "n"), (None, "n")]
    links = spark.createDataFrame(rows, "link string, title string")
    idle = idle_parameters(links)
    assert [tuple(r) for r in idle.collect()] == [("https://s.example", "from")]
    got = {r.link: (r.n_links, r.n_rows) for r in merge_links(links, idle).collect()}
    assert got == {f"https://s.example/{a}?page={p}": (2, 3) for a in "xy" for p in (1, 2)} | {r: (1, 1) for r, _ in rows[12:]}


def brute_starts(counts: list[int]) -> list[int]:
    """The best of all divisions into runs of at least four."""
    n, price = len(counts), 3 * statistics.median(counts)
    options = []
    for k in range(n // 4):
        for cuts in itertools.combinations(range(4, n - 3), k):
            starts = [0, *cuts]
            runs = [counts[a:b] for a, b in zip(starts, [*cuts, n], strict=True)]
            if all(len(r) >= 4 for r in runs):
                options.append((sum(abs(x - statistics.median(r)) for r in runs for x in r) + price * len(runs), len(runs), starts))
    return min(options)[2] if n >= 8 else [0]


def test_level_shifts_equal_brute_force(spark):
    rng = random.Random(4)
    for _ in range(150):
        counts = [rng.choice((1, 2, 3, 20, 21, 60)) if rng.random() < 0.3 else 2 + 20 * (k > 6) for k in range(rng.randint(1, 15))]
        assert run_starts(counts) == brute_starts(counts)
    first = dt.date(2024, 1, 7)
    rows = [("a", first + dt.timedelta(7 * k), 10 if k < 9 else 30) for k in range(20)] + [("b", first + dt.timedelta(7 * k), 900 if k == 5 else 10) for k in range(12)]
    rows += [("a", first, 3), (None, first, 5), ("a", None, 1), ("b", first, None)]
    got = level_shifts(spark.createDataFrame(rows, "fonte string, data_referencia date, volumetria_registros bigint")).collect()
    assert sorted((str(r.fonte), (r.first_day - first).days // 7, r.n_rows, r.level) for r in got) == [("None", 0, 1, 5.0), ("a", 0, 9, 10.0), ("a", 9, 11, 30.0), ("b", 0, 12, 10.0)]
