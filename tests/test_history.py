"""Price history, missing quotes, merged news and quarantine tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.compare import duck, duck_rows, spark_rows
from tests.conftest import data_root
from tickerlake.operators.quote_history import plan_quote_backfill, quote_bar_history
from tickerlake.plans import history_reports
from tickerlake.plans.history_sql import BY_QUERY


@pytest.mark.parametrize("folder", ("sf0.001", "odd"))
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_reference_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    assert spark_rows(getattr(history_reports, name)(spark, path)) == duck_rows(duck(path), BY_QUERY[name])


def test_a_value_that_comes_back_is_a_new_version(spark):
    day, bar = dt.date(2025, 1, 2), (1.0, 1.0, 1.0)
    rows = [(None, day, dt.date(2025, 1, 2 + k), k, *bar, close, 5) for k, close in enumerate((1.0, 1.0, None, None, 1.0))]
    silver = spark.createDataFrame(
        rows, "symbol string, data_referencia date, snapshot_date date, response_id long, open double, high double, low double, close double, volume long"
    )
    got = sorted((r.valid_from.day, r.valid_to and r.valid_to.day, r.close) for r in quote_bar_history(silver).collect())
    assert got == [(2, 4, 1.0), (4, 6, None), (6, None, 1.0)]


def test_runs_of_missing_days_end_where_the_symbol_trades(spark):
    days = [dt.date(2025, 1, d) for d in (2, 3, 6, 7, 8)]
    held = [("A", d) for d in days] + [("B", days[1]), ("B", days[3])]
    silver = spark.createDataFrame(held, "symbol string, data_referencia date")
    got = sorted(tuple(r) for r in plan_quote_backfill(silver, compact_days=2).collect())
    assert got == [("B", days[2], days[2], 1, True), ("B", days[4], days[4], 1, False)]
