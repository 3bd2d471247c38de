"""Damaged or unusual input costs only the part that is damaged."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tickerlake.functions.payload import classify_body
from tickerlake.operators import news as N
from tickerlake.operators import quotes as Q
from tickerlake.operators.html_cards import extract_cards
from tickerlake.operators.sequence import previous_in_group
from tickerlake.sinks.lake import write_bronze_exports
from tickerlake.streaming import news_counts

BAR = {"1. open": "1.0", "2. high": "2.0", "3. low": "0.5", "4. close": "1.5", "5. volume": "10"}


def doc(i: int, day: str, category: str = "A") -> str:
    # Made-up documents in the layout of an export.
    return json.dumps({"_id": {"$oid": f"{i:024x}"}, "titulo": "t", "link": f"l{i}", "categoria": category, "fonte": "f", "data_coleta": {"$date": f"{day}T10:00:00.000Z"}})


def test_one_bad_bar_costs_one_bar(spark):
    series = {"2024-01-02": BAR, "2024-01-03": "not a bar", "2024-01-04": None, "2024-01-05": BAR}
    body = json.dumps({"Meta Data": {"2. Symbol": "ZABC3.SA"}, "Time Series (Daily)": series})
    rows = Q.silver_quotes(spark.createDataFrame([(body,)], "body string")).orderBy("data_particao").collect()
    assert [(r.data_particao, r.close) for r in rows] == [("2024-01-02", 1.5), ("2024-01-03", None), ("2024-01-05", 1.5)]


@pytest.mark.parametrize(("body", "status"), [
    ('{"a":1} xx', "invalid"), ('{"a":1}{"b":2}', "invalid"), ("{'a':1}", "invalid"), ('{"a":1}] x', "invalid"), ("", "invalid"), ("[1]", "invalid"),
    ('{"a":1,"a":2}', "no_series"), (' {"a": [1, 2]} ', "no_series"), ("{}", "empty"),
])
def test_only_one_valid_object_is_a_body(spark, body, status):
    assert spark.createDataFrame([(body,)], "body string").select(classify_body("body").alias("s")).first().s == status


def test_text_behind_a_document_is_not_json(spark):
    rows = [(1, dt.date(2024, 1, 2), 0, doc(1, "2024-01-02") + " junk"), (1, dt.date(2024, 1, 2), 1, doc(2, "2024-01-02"))]
    exports = spark.createDataFrame(rows, "export_id long, export_date date, position int, doc string")
    assert [r.noticias_id for r in N.silver_news(exports, keep=("position",)).orderBy("position").collect()] == [None, f"{2:024x}"]
    assert [(r.position, r.reason) for r in N.quarantine_bad_exports(exports).collect()] == [(0, "not_json")]


CARD = '<div class="basis-1/4 px-6 md:px-0"><div class="line-clamp-1"><div class="!text-wl-brand-text">Economy</div></div><div class="md:line-clamp-3"><h2><a href="/x">{}</a></h2></div></div>'


@pytest.mark.parametrize(("page", "title"), [
    ("<![x[ y ]]>" + CARD.format("One"), "One"), (CARD.format("Profit < expected"), "Profit < expected"),
    (CARD.format("Two<!-- note --> parts"), "Twoparts"), ("<![CDATA[ z ]]>" + CARD.format("Three"), "Three"),
])
def test_cards_survive_rejected_markup(page, title):
    assert extract_cards(page) == [(0, title, "/x", "Economy")]


def test_previous_rows_without_exchange_reuse(spark):
    rows = spark.range(60_000).select((F.col("id") % 3).cast("string").alias("g"), "id")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        found = previous_in_group(rows, "g", ["id"], ["id"], partitions=16)
        wrong = found.where(~F.col("prev_id").eqNullSafe(F.when(F.col("id") >= 3, F.col("id") - 3)))
        assert wrong.count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_one_export_day_is_written_by_several_tasks(spark, tmp_root):
    rows = spark.range(4000).select(F.lit(dt.date(2024, 1, 2)).alias("export_date"), F.lit(1).alias("export_id"), F.col("id").cast("int").alias("position"), F.lpad("id", 6, "0").alias("doc"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_bronze_exports(rows, tmp_root)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = spark.read.text(f"{tmp_root}/news_data").groupBy(F.input_file_name().alias("f")).agg(F.min("value").alias("a"), F.max("value").alias("b")).orderBy("f").collect()
    assert len(files) > 1 and all(x.b < y.a for x, y in zip(files, files[1:]))


def test_late_exports_are_counted(spark, tmp_root):
    days = ["2024-01-09", "2024-01-10", "2024-01-02"]
    for k, day in enumerate(days):
        row = (k, dt.date.fromisoformat(day), 0, doc(k, day))
        spark.createDataFrame([row, row], "export_id long, export_date date, position int, doc string").coalesce(1).write.parquet(f"{tmp_root}/in/wave={k}")
        news_counts.start_daily_counts(spark, f"{tmp_root}/in/*", f"{tmp_root}/counts", f"{tmp_root}/checkpoint").awaitTermination()
    got = {(r.data_particao, r.total_noticias) for r in news_counts.read_daily_counts(spark, f"{tmp_root}/counts").collect()}
    assert got == {(d, 1) for d in days}
