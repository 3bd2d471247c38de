"""Scalar cleaning rules on hand-picked values, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickerlake.functions import parsing as P
from tickerlake.functions.payload import classify_body, last_wins_entries

NUMBERS = [
    ("31.5000", 31.5, 315000),
    ("R$ 1,234.56", 1234.56, 123456),
    ("1.234,56", 1.23456, 123456),
    ("-5.25", 5.25, 525),
    ("1e3", 13.0, 13),
    ("12.3K", 12.3, 123),
    ("15,3542", 153542.0, 153542),
    (".5", 0.5, 5),
    ("1.2.3", None, 123),
    ("99999999999999999999", 1e20, None),
    ("N/A", None, None),
    (".", None, None),
    ("", None, None),
    (None, None, None),
]


def test_price_and_volume(spark):
    df = spark.createDataFrame([(r,) for r, _, _ in NUMBERS], "raw string")
    got = {r["raw"]: (r["p"], r["v"]) for r in
           df.select("raw", P.parse_price("raw").alias("p"), P.parse_volume("raw").alias("v")).collect()}
    for raw, price, volume in NUMBERS:
        assert got[raw] == (price, volume), raw


DAYS = [
    ("2024-01-05", dt.date(2024, 1, 5)),
    ("2024-1-5", dt.date(2024, 1, 5)),
    ("2024-01-05 16:00:00", dt.date(2024, 1, 5)),
    ("2024-02-30", None),
    ("05/01/2024", None),
    ("2024", None),
    ("", None),
]


def test_days(spark):
    df = spark.createDataFrame([(r,) for r, _ in DAYS], "raw string")
    got = dict(df.select("raw", P.parse_day("raw").alias("d")).collect())
    for raw, day in DAYS:
        assert got[raw] == day, raw
    keys = dict(df.select("raw", P.day_key(P.parse_day("raw"))).collect())
    assert keys["2024-01-05"] == "2024-01-05" and keys["2024-02-30"] is None


INSTANTS = [
    ("2025-10-21T01:30:00.123Z", dt.datetime(2025, 10, 21, 1, 30, 0, 123000)),
    ("2024-02-20T22:15:00.000-03:00", dt.datetime(2024, 2, 21, 1, 15)),
    ("2024-02-20T22:15:00Z", dt.datetime(2024, 2, 20, 22, 15)),
    ("2024-02-20T22:15:00.123456Z", dt.datetime(2024, 2, 20, 22, 15, 0, 123456)),
    ("2024-02-20 22:15:00", None),
    ("1700000000000", None),
    ("2024-02-20T22:15:00", None),
]


def test_instants_are_utc(spark):
    df = spark.createDataFrame([(r,) for r, _ in INSTANTS], "raw string")
    ts = P.parse_instant("raw")
    got = {r[0]: (r[1], r[2]) for r in df.select("raw", ts, P.day_key(ts)).collect()}
    for raw, want in INSTANTS:
        assert got[raw][0] == want, raw
    assert got["2024-02-20T22:15:00.000-03:00"][1] == "2024-02-21"


@pytest.mark.parametrize("day,ano,semana,ano_iso", [
    (dt.date(2024, 12, 30), 2024, 1, 2025),
    (dt.date(2025, 1, 2), 2025, 1, 2025),
    (dt.date(2021, 1, 1), 2021, 53, 2020),
    (dt.date(2024, 1, 2), 2024, 1, 2024),
])
def test_week_keys(spark, day, ano, semana, ano_iso):
    df = spark.createDataFrame([(day,)], "d date")
    a, s = P.week_keys("d")
    iso, _ = P.week_keys("d", iso_year=True)
    assert tuple(df.select(a, s, iso).first()) == (ano, semana, ano_iso)


def test_links(spark):
    rows = [("https://news.example/list?p=2", "/a"), ("https://news.example:8080/x/", "x"),
            ("https://news.example", "httpfoo"), ("https://news.example", "HTTP://a"),
            ("https://news.example", ""), ("https://news.example", "//cdn.example/x")]
    df = spark.createDataFrame(rows, "url string, raw string")
    got = [tuple(r) for r in df.select(P.url_origin("url").alias("o"), "raw").select(
        "o", P.absolute_link("raw", "o")).collect()]
    assert got == [
        ("https://news.example", "https://news.example/a"),
        ("https://news.example:8080", "https://news.example:8080x"),
        ("https://news.example", "httpfoo"),
        ("https://news.example", "https://news.exampleHTTP://a"),
        ("https://news.example", "https://news.example"),
        ("https://news.example", "https://news.example//cdn.example/x"),
    ]


BODIES = [
    ('{"Meta Data": {}, "Time Series (Daily)": {"2025-01-02": null}}', "ok"),
    ('{"Information": "rate limit"}', "no_series"),
    ('{}', "empty"),
    ('  {"Error Message": ""} ', "error"),
    ('{"error message": "x"}', "no_series"),
    ("<html>", "invalid"),
    ("[1, 2]", "invalid"),
    ('{"Meta Data": {', "invalid"),
    (None, "invalid"),
]


def test_classify(spark):
    df = spark.createDataFrame([(b,) for b, _ in BODIES], "body string")
    got = [r[0] for r in df.select(classify_body("body")).collect()]
    assert got == [s for _, s in BODIES]


def test_repeated_keys_keep_the_last_value(spark):
    df = spark.createDataFrame([({"a": "1"},)], "m map<string,string>").select(
        F.from_json(F.lit('{"b": "x", "a": "1", "b": "y", "c": null, "a": "2"}'), "map<string,string>").alias("m")
    )
    got = sorted((e["key"], e["value"]) for e in df.select(last_wins_entries("m").alias("e")).first()["e"])
    assert got == [("a", "2"), ("b", "y"), ("c", None)]


def test_cluster_settings_scale_with_the_shuffle():
    from tickerlake.session import cluster_settings

    small = cluster_settings(1 << 30)
    big = cluster_settings(100 << 40)
    assert int(small["spark.sql.shuffle.partitions"]) >= 8
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
