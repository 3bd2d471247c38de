"""Each report equals its independent DuckDB statement on the test tables."""

from __future__ import annotations

import os

import pytest

from tests.compare import duck
from tests.conftest import data_root
from tickerlake.plans import news_reports
from tickerlake.plans import reference_sql
from tickerlake.plans.reference_sql import BY_QUERY

FOLDERS = ("sf0.001", "sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_links_within_error(spark, folder):
    """Estimates stay within max(2, 5%) of the exact distinct link count."""
    path = os.path.join(data_root(), folder)
    exact = dict(duck(path).execute(
        f"WITH {reference_sql._silver_news()} "
        "SELECT data_particao, count(DISTINCT link_noticia) FROM silver GROUP BY ALL"
    ).fetchall())
    got = {r[0]: r[1] for r in news_reports.approx_distinct_links_per_day(spark, path).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= max(2, 0.05 * n), day
