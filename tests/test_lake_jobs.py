"""Jobs that write the lake, read back, equal their reference statements."""

from __future__ import annotations

import os

import pytest

from tests.compare import duck, duck_rows, spark_rows
from tests.conftest import data_root
from tickerlake.plans import lake_jobs
from tickerlake.plans.reference_sql import BY_QUERY

JOBS = {
    "land_quote_responses": lake_jobs.land_quote_responses_report,
    "scan_quote_responses": lake_jobs.scan_quote_responses_report,
    "read_bronze_quotes": lake_jobs.read_bronze_quotes_report,
    "read_bronze_news": lake_jobs.read_bronze_news_report,
    "export_news_to_bronze": lake_jobs.export_news_report,
    "extended_json_round_trip": lake_jobs.extended_json_round_trip,
    "read_silver_range": lake_jobs.read_silver_range_report,
    "run_daily_load": lake_jobs.daily_load_report,
    "record_source_volumes": lake_jobs.record_source_volumes_report,
    "append_volume_metrics": lake_jobs.append_volume_metrics_report,
    "transform_bronze_to_gold": lake_jobs.transform_bronze_to_gold_report,
}


@pytest.mark.parametrize("folder", ("sf0.001", "odd"))
@pytest.mark.parametrize("name", sorted(JOBS))
def test_lake_job_matches_reference_sql(spark, tmp_root, name, folder):
    path = os.path.join(data_root(), folder)
    expected = duck_rows(duck(path), BY_QUERY[name])
    got = spark_rows(JOBS[name](spark, path, root=tmp_root))
    assert len(got) == len(expected)
    assert got == expected
