"""Streaming jobs end at the batch result, across restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.conftest import data_root
from tickerlake.operators import news as N
from tickerlake.sinks import write_bronze_quotes
from tickerlake.sources.tables import read_table
from tickerlake.streaming import news_counts, weekly_latest


def _waves(df, col, n=3):
    keys = sorted(r[0] for r in df.select(col).distinct().collect())
    size = -(-len(keys) // n)
    return [df.where(F.col(col).isin(keys[i:i + size])) for i in range(0, len(keys), size)]


def _drain(q):
    q.awaitTermination()
    assert q.exception() is None


def test_news_counts_stream(spark, tmp_root):
    path = os.path.join(data_root(), "odd")
    exports = read_table(spark, path, "news_exports")
    waves = _waves(exports, "export_date")
    # the last wave repeats rows of the first: they must count once
    waves.append(waves[0])
    for i, w in enumerate(waves):
        w.coalesce(1).write.parquet(f"{tmp_root}/in/w={i}")
        _drain(news_counts.start_daily_counts(spark, f"{tmp_root}/in/*", f"{tmp_root}/out", f"{tmp_root}/ck"))
    expected = N.daily_news_counts(N.silver_news(N.distinct_export_rows(exports)))
    assert spark_rows(news_counts.read_daily_counts(spark, f"{tmp_root}/out")) == spark_rows(expected)


def test_weekly_latest_stream(spark, tmp_root):
    path = os.path.join(data_root(), "sf0.001")
    responses = read_table(spark, path, "quote_responses").withColumn("d", F.to_date("fetched_at"))
    for i, w in enumerate(_waves(responses, "d")):
        w.drop("d").coalesce(1).write.parquet(f"{tmp_root}/in/w={i}")
        _drain(weekly_latest.start_weekly_latest(
            spark, f"{tmp_root}/in/*", f"{tmp_root}/state", f"{tmp_root}/out", f"{tmp_root}/ck", buckets=4))
    expected = weekly_latest.weekly_latest(read_table(spark, path, "quote_responses"))
    assert spark_rows(weekly_latest.read_weekly_latest(spark, f"{tmp_root}/out")) == spark_rows(expected)


def test_weekly_latest_stream_retracts_replaced_bodies(spark, tmp_root):
    """A later call replacing a body removes that body's bars, even when its
    bucket is left without any."""
    import datetime as dt
    import json

    from tickerlake.schemas import QUOTE_RESPONSES

    def body(close):
        return json.dumps({"Meta Data": {"2. Symbol": "AAA3.SA"}, "Time Series (Daily)": {
            "2025-01-02": {"1. open": "1", "2. high": "2", "3. low": "0.5", "4. close": str(close),
                           "5. volume": "10"}}})

    waves = [
        [(1, "AAA3.SA", dt.date(2025, 1, 2), dt.datetime(2025, 1, 2, 18), 200, body(1.5))],
        [(2, "AAA3.SA", dt.date(2025, 1, 2), dt.datetime(2025, 1, 2, 19), 200, '{"Note": "busy"}')],
        # an older call arriving late never wins
        [(3, "AAA3.SA", dt.date(2025, 1, 2), dt.datetime(2025, 1, 2, 17), 200, body(9.0))],
    ]
    for i, rows in enumerate(waves):
        spark.createDataFrame(rows, QUOTE_RESPONSES).coalesce(1).write.parquet(f"{tmp_root}/in/w={i}")
        _drain(weekly_latest.start_weekly_latest(
            spark, f"{tmp_root}/in/*", f"{tmp_root}/state", f"{tmp_root}/out", f"{tmp_root}/ck", buckets=2))
        got = weekly_latest.read_weekly_latest(spark, f"{tmp_root}/out").collect()
        assert len(got) == (1 if i == 0 else 0)


def test_weekly_latest_stream_groups_by_the_body_symbol(spark, tmp_root):
    """Two requested symbols whose bodies report the same symbol form one
    weekly group, as in the batch report."""
    import datetime as dt
    import json

    from tickerlake.schemas import QUOTE_RESPONSES

    def body(day, close):
        return json.dumps({"Meta Data": {"2. Symbol": "AAA3.SA"}, "Time Series (Daily)": {
            day: {"1. open": "1", "2. high": "9", "3. low": "0.5", "4. close": str(close), "5. volume": "10"}}})

    rows = [
        (1, "AAA3", dt.date(2025, 1, 6), dt.datetime(2025, 1, 6, 18), 200, body("2025-01-06", 2.0)),
        (2, "AAA3.SA", dt.date(2025, 1, 7), dt.datetime(2025, 1, 7, 18), 200, body("2025-01-07", 4.0)),
        (3, "aaa3 ", dt.date(2025, 1, 8), dt.datetime(2025, 1, 8, 18), 200, body("2025-01-06", 3.0)),
    ]
    for i, row in enumerate(rows):
        spark.createDataFrame([row], QUOTE_RESPONSES).coalesce(1).write.parquet(f"{tmp_root}/in/w={i}")
        _drain(weekly_latest.start_weekly_latest(
            spark, f"{tmp_root}/in/*", f"{tmp_root}/state", f"{tmp_root}/out", f"{tmp_root}/ck", buckets=8))
    expected = weekly_latest.weekly_latest(spark.createDataFrame(rows, QUOTE_RESPONSES))
    got = weekly_latest.read_weekly_latest(spark, f"{tmp_root}/out")
    assert spark_rows(got) == spark_rows(expected)
    assert got.count() == 1


def test_weekly_latest_stream_stores_each_part_in_one_file(spark, tmp_root):
    """Bars kept from earlier batches are dealt out again with the new ones."""
    responses = read_table(spark, os.path.join(data_root(), "sf0.001"), "quote_responses")
    for batch in _waves(responses, "snapshot_date"):
        weekly_latest.merge_weekly_batch(batch, f"{tmp_root}/state", f"{tmp_root}/out", buckets=2)
    files = [len([n for n in names if n.endswith(".parquet")]) for _, _, names in os.walk(f"{tmp_root}/state/bars")]
    assert max(files) == 1
