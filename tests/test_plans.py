"""Plan shape: built-in expressions only, pushdown, and a plan whose size
does not grow with the number of trading days."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_root
from tickerlake.operators import quotes as Q
from tickerlake.plans import news_reports, quote_reports
from tickerlake.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    quote_reports.weekly_quote_summary, quote_reports.silver_quotes,
    quote_reports.weekly_quote_summary_corrected, news_reports.daily_news_counts,
])
def test_no_python_in_quote_and_news_plans(spark, job):
    text = plan_text(job(spark, os.path.join(data_root(), "sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_plan_size_does_not_depend_on_the_data(spark):
    small = plan_text(quote_reports.weekly_quote_summary(spark, os.path.join(data_root(), "sf0.001")))
    large = plan_text(quote_reports.weekly_quote_summary(spark, os.path.join(data_root(), "sf0.01")))
    strip = lambda t: "".join(ch for ch in t if not ch.isdigit()).replace("sf.", "")
    assert len(strip(small)) == len(strip(large))


def test_scan_reads_only_needed_columns(spark):
    df = quote_reports.classify_quote_responses(spark, os.path.join(data_root(), "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "http_status" not in text and "fetched_at" not in text


def test_landing_parses_each_body_once(spark):
    calls = Q.classify_quote_responses(read_table(spark, os.path.join(data_root(), "sf0.001"), "quote_responses"))
    text = Q.select_landing_winners(calls)._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("from_json(") == 1 and text.count("jsonObjectKeys(") == 1
