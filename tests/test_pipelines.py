"""Quote and news pipelines on small hand-built inputs, odd rows included."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from tickerlake.functions.payload import decode_bars, decode_payload
from tickerlake.operators import news as N
from tickerlake.operators import quotes as Q
from tickerlake.plans import lake_jobs
from tickerlake.schemas import NEWS_DOCUMENTS, NEWS_EXPORTS, QUOTE_RESPONSES


def body(days: dict) -> str:
    return json.dumps({"Meta Data": {"2. Symbol": "AAA3.SA"}, "Time Series (Daily)": days}, indent=4)


def bar(close, volume):
    return {"1. open": "1.0000", "2. high": "99.0000", "3. low": "0.5000",
            "4. close": f"{close:.4f}", "5. volume": str(volume)}


def ts(day: str, hour: int = 18) -> dt.datetime:
    return dt.datetime.fromisoformat(day) + dt.timedelta(hours=hour)


@pytest.fixture
def responses(spark):
    rows = [
        (1, "AAA3.SA", dt.date(2024, 1, 2), ts("2024-01-02"), 200, body({"2024-01-02": bar(5, 50)})),
        (2, "AAA3.SA", dt.date(2024, 12, 30), ts("2024-12-30"), 200,
         body({"2024-12-27": bar(10, 100), "2024-12-30": bar(12, 200)})),
        (3, " aaa3.sa", dt.date(2025, 1, 2), ts("2025-01-02"), 200,
         body({"2024-12-30": bar(13, 250), "2024-12-31": None, "2025-01-02": bar(20, 300)})),
        # exact copy of the row above
        (3, " aaa3.sa", dt.date(2025, 1, 2), ts("2025-01-02"), 200,
         body({"2024-12-30": bar(13, 250), "2024-12-31": None, "2025-01-02": bar(20, 300)})),
        (4, "AAA3.SA", dt.date(2025, 1, 3), ts("2025-01-03"), 200, '{"Information": "rate limit"}'),
        # an earlier call of the same key loses to the later one
        (5, "AAA3.SA", dt.date(2024, 1, 2), ts("2024-01-02", 9), 200, body({"2024-01-02": bar(7, 70)})),
        (6, "AAA3.SA", dt.date(2025, 1, 4), ts("2025-01-04"), 200, '{"Error Message": "bad symbol"}'),
        (7, "AAA3.SA", dt.date(2025, 1, 4), ts("2025-01-04", 19), None, None),
        (8, "AAA3.SA", dt.date(2025, 1, 5), ts("2025-01-05"), 502, "<html>"),
        (9, "AAA3.SA", dt.date(2025, 1, 5), ts("2025-01-05", 19), 200, "{}"),
    ]
    return spark.createDataFrame(rows, QUOTE_RESPONSES)


def weekly(df):
    return {(r["ano"], r["semana"]): (r["preco_medio_fechamento_semanal"], r["volume_total_semanal"])
            for r in df.collect()}


def test_overlap_and_year_boundary(responses):
    landed = Q.select_landing_winners(Q.classify_quote_responses(responses))
    assert sorted(r["response_id"] for r in landed.collect()) == [1, 2, 3, 4]
    silver = Q.silver_quotes(landed, keep=("snapshot_date", "response_id"))
    assert silver.count() == 5
    assert weekly(Q.weekly_quote_summary(silver)) == {
        (2024, 1): (10.0, 500), (2024, 52): (10.0, 100), (2025, 1): (20.0, 300)}
    latest = Q.latest_snapshot_quotes(silver)
    assert latest.count() == 4
    assert weekly(Q.weekly_quote_summary(latest, iso_year=True)) == {
        (2024, 1): (5.0, 50), (2024, 52): (10.0, 100), (2025, 1): (16.5, 550)}
    assert Q.latest_snapshot_quotes(latest.withColumn("snapshot_date", F.lit(None).cast("date"))
                                    .withColumn("response_id", F.lit(0))).count() == 4


def test_sound_bodies_are_decoded_once_and_others_bar_by_bar(spark):
    """The bodies, most of them malformed, are made up for the test."""
    good = '{"1. open": "1.5", "5. volume": "7"}'
    series = [
        f'{{"a": {good}, "b": null}}', f'{{"a": {good}, "b": "text", "c": [1]}}', f'{{"a": null, "a": {good}}}',
        '{"a": {"1. open": NaN, "2. high": 2.50}}', f'{{"a": {good}, "b": {{"1. op', "null", "[]",
    ]
    texts = [f'{{"Meta Data": {{"2. Symbol": "S"}}, "Time Series (Daily)": {s}}}' for s in series]
    bodies = spark.createDataFrame(list(enumerate([*texts, "", None, "[1]"])), "response_id long, body string")
    fields = ("response_id", "meta_symbol", "data_str", F.map_entries("bar").cast("string"))
    got, expected = Q.series_entries(bodies, ("response_id",)), Q.payload_entries(bodies, decode_payload("body"), ("response_id",))
    assert sorted(map(str, got.select(*fields).collect())) == sorted(map(str, expected.select(*fields).collect()))

    # Repeated days aside, only the malformed ones are decoded again.
    sound = decode_bars("body")["_corrupt_record"].isNull()
    assert [r[0] for r in bodies.where(sound & F.col("body").isNotNull()).select("response_id").collect()][:2] == [0, 2]


def export_doc(oid, link, cat, when):
    doc = {"_id": {"$oid": oid}, "titulo": "Bolsa sobe", "link": link, "fonte": "Example",
           "data_coleta": {"$date": when}}
    if cat is not None:
        doc["categoria"] = cat
    return json.dumps(doc)


@pytest.fixture
def exports(spark):
    a = export_doc("00000000000000000000000a", "https://news.example/a", "Mercados", "2025-10-21T01:30:00.123Z")
    b = export_doc("00000000000000000000000b", "https://news.example/b", "Economia", "2025-10-21T12:00:00Z")
    c = export_doc("00000000000000000000000c", "https://news.example/a", "Mercados", "2025-10-23T09:00:00Z")
    d = export_doc("00000000000000000000000d", "https://news.example/d", None, "2025-10-23T09:00:01Z")
    rows = [
        (1, dt.date(2025, 10, 21), 0, a), (1, dt.date(2025, 10, 21), 1, b),
        (2, dt.date(2025, 10, 22), 0, a), (2, dt.date(2025, 10, 22), 1, b),
        (2, dt.date(2025, 10, 22), 1, b),  # landed twice
        (3, dt.date(2025, 10, 23), 0, c), (3, dt.date(2025, 10, 23), 1, d),
    ]
    return spark.createDataFrame(rows, NEWS_EXPORTS)


def test_news_repeats_and_first_sightings(exports):
    silver = N.silver_news(N.distinct_export_rows(exports), keep=("export_date", "export_id", "position"))
    assert silver.count() == 6
    counts = {(r[0], r[1]): r[2] for r in N.daily_news_counts(silver).collect()}
    assert counts == {("2025-10-21", "Mercados"): 2, ("2025-10-21", "Economia"): 2,
                      ("2025-10-23", "Mercados"): 1, ("2025-10-23", None): 1}
    assert N.first_sighting_by_id(silver).count() == 4
    by_link = N.first_sighting_by_link(silver)
    assert by_link.count() == 3
    assert by_link.where(F.col("link_noticia").endswith("/a")).first()["noticias_id"].endswith("a")


def test_truncated_doc_gives_an_all_null_row(spark):
    rows = [(1, dt.date(2025, 1, 1), 0, '{"_id": {"$oid": "ab"}, "titulo": "x'),
            (1, dt.date(2025, 1, 1), 1, '{"_id": {"$oid": "cd"}, "data_coleta": {"$numberLong": "1"}}')]
    exports = spark.createDataFrame(rows, NEWS_EXPORTS)
    silver = N.silver_news(exports).collect()
    assert sorted((tuple(r) for r in silver), key=str) == sorted([
        (None,) * 7, ("cd", None, None, None, None, None, None)], key=str)
    reasons = sorted(r["reason"] for r in N.quarantine_bad_exports(exports).collect())
    assert reasons == ["bad_time", "not_json"]


def test_export_round_trip_and_skip_when_empty(spark, tmp_root):
    docs = spark.createDataFrame([
        ("0123456789abcdef01234567", "Açúcar sobe", "https://n.example/1", None, "site",
         dt.datetime(2025, 3, 30, 23, 59, 59, 999000)),
        ("0123456789abcdef01234568", "Café", "https://n.example/2", "", "site",
         dt.datetime(2025, 3, 31, 0, 0, 0)),
    ], NEWS_DOCUMENTS)
    day = dt.date(2025, 3, 31)
    assert lake_jobs.export_news_to_bronze(docs, tmp_root, day)
    assert not lake_jobs.export_news_to_bronze(docs.limit(0), tmp_root, day)
    back = lake_jobs.bronze_silver_news(spark, tmp_root).select(
        "noticias_id", "titulo_noticia", "link_noticia", "categoria_noticia", "fonte_noticia", "data_coleta")
    assert sorted((tuple(r) for r in back.collect()), key=str) == sorted((tuple(r) for r in docs.collect()), key=str)


def test_record_source_volumes_appends_or_stores_nothing(spark, responses, tmp_root):
    docs = spark.createDataFrame([("a" * 24, "t", "l", None, "site", dt.datetime(2025, 1, 1))], NEWS_DOCUMENTS)
    target = f"{tmp_root}/metrics"
    lake_jobs.record_source_volumes(spark, responses, docs, target, dt.date(2025, 1, 2))
    lake_jobs.record_source_volumes(spark, responses, docs, target, dt.date(2025, 1, 2))
    stored = sorted(tuple(r) for r in spark.read.parquet(target).collect())
    assert stored == sorted([(dt.date(2025, 1, 2), "api_acoes", 3), (dt.date(2025, 1, 2), "mongodb_noticias", 1)] * 2)
    with pytest.raises(Exception):
        lake_jobs.record_source_volumes(spark, responses, docs, target, dt.date(2025, 1, 4))
    assert spark.read.parquet(target).count() == 4
