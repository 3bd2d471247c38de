"""Properties over generated quote bodies and news exports."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tickerlake.operators import news as N
from tickerlake.operators import quotes as Q
from tickerlake.schemas import NEWS_EXPORTS, QUOTE_RESPONSES

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

DAYS = [dt.date(2024, 12, 20) + dt.timedelta(days=i) for i in range(20)]
VALUES = st.sampled_from(["12.5000", "-3.2", "1,5", "N/A", "", "7", "12.3K", "0.0001"])
BAR = st.one_of(st.none(), st.fixed_dictionaries({
    "1. open": VALUES, "2. high": VALUES, "3. low": VALUES, "4. close": VALUES,
}, optional={"5. volume": VALUES}))
# A series as a list of (day, bar) pairs; a day may repeat, as in some bodies.
SERIES = st.lists(st.tuples(st.sampled_from(DAYS), BAR), max_size=8)


def body_text(symbol: str, pairs) -> str:
    entries = ", ".join(f'"{d.isoformat()}": {json.dumps(b)}' for d, b in pairs)
    return '{"Meta Data": {"2. Symbol": %s}, "Time Series (Daily)": {%s}}' % (json.dumps(symbol), entries)


RESPONSES = st.lists(
    st.tuples(st.sampled_from(["AAA3.SA", "bbb4.sa", " CCC5.SA"]), st.sampled_from(DAYS[:6]),
              st.integers(0, 3), SERIES),
    min_size=1, max_size=6,
)


def to_rows(generated):
    rows = []
    for i, (symbol, snap, hour, pairs) in enumerate(generated, start=1):
        fetched = dt.datetime.combine(snap, dt.time(10 + hour))
        rows.append((i, symbol, snap, fetched, 200, body_text(symbol.strip().upper(), pairs)))
    return rows


def last_values(pairs):
    out = {}
    for d, b in pairs:
        out[d] = b
    return out


@SETTINGS
@given(RESPONSES)
def test_silver_rows_are_the_non_null_last_values(spark, generated):
    rows = to_rows(generated)
    df = spark.createDataFrame(rows, QUOTE_RESPONSES)
    landed = Q.select_landing_winners(Q.classify_quote_responses(df))
    winners = {r["response_id"] for r in landed.collect()}
    expected = sum(
        sum(1 for b in last_values(pairs).values() if b is not None)
        for i, (_, _, _, pairs) in enumerate(generated, start=1) if i in winners
    )
    silver = Q.silver_quotes(landed, keep=("snapshot_date", "response_id"))
    assert silver.count() == expected
    # one unpivoted row per distinct key of every ok body
    unpivot = Q.unpivot_series(Q.classify_quote_responses(df))
    assert unpivot.count() == sum(len(last_values(p)) for *_, p in generated)
    # keeping the latest snapshot twice changes nothing
    once = Q.latest_snapshot_quotes(silver)
    again = Q.latest_snapshot_quotes(
        once.withColumn("snapshot_date", F.lit(dt.date(2000, 1, 1))).withColumn("response_id", F.lit(0)))
    assert spark_rows(once) == spark_rows(again)


@SETTINGS
@given(RESPONSES, st.integers(1, 7))
def test_weekly_report_does_not_depend_on_partitioning(spark, generated, parts):
    df = spark.createDataFrame(to_rows(generated), QUOTE_RESPONSES)

    def weekly(frame):
        landed = Q.select_landing_winners(Q.classify_quote_responses(frame))
        silver = Q.silver_quotes(landed, keep=("snapshot_date", "response_id"))
        return spark_rows(Q.weekly_quote_summary(Q.latest_snapshot_quotes(silver), iso_year=True))

    assert weekly(df.coalesce(1)) == weekly(df.repartition(parts))


DOCS = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 4), st.sampled_from(["Mercados", "", None, "Economia"]),
              st.sampled_from(["2025-10-21T01:30:00.123Z", "2025-10-21T23:59:59-03:00", "bad", None]),
              st.booleans()),
    max_size=12,
)


@SETTINGS
@given(DOCS)
def test_daily_counts_sum_to_the_silver_rows(spark, generated):
    rows = []
    for export_id, position, cat, when, truncated in generated:
        doc = {"_id": {"$oid": f"{export_id:012x}{position:012x}"}, "titulo": "t", "link": f"/n/{position}",
               "fonte": "site", "data_coleta": {"$date": when}}
        if cat is not None:
            doc["categoria"] = cat
        text = json.dumps(doc)
        rows.append((export_id, dt.date(2025, 10, 20 + export_id), position, text[:-5] if truncated else text))
    exports = N.distinct_export_rows(spark.createDataFrame(rows, NEWS_EXPORTS))
    silver = N.silver_news(exports, keep=("export_date", "export_id", "position"))
    n = silver.count()
    assert n == len({(e, p) for e, p, *_ in generated})
    total = N.daily_news_counts(silver).agg(F.sum("total_noticias")).first()[0]
    assert (total or 0) == n
    dedup = N.daily_news_counts(N.first_sighting_by_link(silver)).agg(F.sum("total_noticias")).first()[0]
    assert (dedup or 0) == silver.where(F.col("link_noticia").isNotNull()).select("link_noticia").distinct().count()
