"""Quote operators: classify, land, unpivot, type and aggregate.

The series of a body is a JSON object keyed by trading day.  It is decoded
as a map and exploded, which keeps the plan the same size whatever the
number of distinct days, and costs one row per date entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.parsing import day_key, parse_day, parse_price, parse_volume, week_keys
from tickerlake.functions.payload import (
    LANDED_STATUSES,
    META,
    SERIES,
    classify_body,
    decode_bar,
    decode_bars,
    decode_payload,
    distinct_key_count,
    landing_symbol,
    last_wins_entries,
    let,
    null_value_count,
)

BAR_FIELDS = (("open", "1. open"), ("high", "2. high"), ("low", "3. low"),
              ("close", "4. close"), ("volume", "5. volume"))


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Collapse exact repeats of a response (same response_id).

    Repeats are whole-row copies; only the narrow columns are compared for
    the winner, while the body travels once per surviving id.
    """
    return responses.dropDuplicates(["response_id"])


def classify_quote_responses(responses: DataFrame) -> DataFrame:
    """Add ``status``: invalid, error, empty, no_series or ok."""
    return responses.withColumn("status", classify_body("body"))


def response_policy(classified: DataFrame) -> DataFrame:
    """What landing and the weekly monitor do with each classified response.

    ``landed`` for ok and no_series; ``monitor_count`` is the number of
    distinct series keys for ok, 0 for no_series and empty, NULL for error
    and invalid, which make the monitor fail.
    """
    status = F.col("status")
    series = decode_payload("body").getField(SERIES)
    count = (
        F.when(status == "ok", F.coalesce(distinct_key_count(series), F.lit(0)))
        .when(status.isin("no_series", "empty"), F.lit(0))
        .cast("bigint")
    )
    return classified.select(
        "response_id", "status",
        status.isin(*LANDED_STATUSES).alias("landed"),
        count.alias("monitor_count"),
        status.isin("error", "invalid").alias("monitor_fails"),
    )


def select_landing_winners(classified: DataFrame) -> DataFrame:
    """Pick, per landing key (normal symbol, snapshot day), the body to land.

    Only ok and no_series bodies are candidates; the latest ``fetched_at``
    wins, then the larger ``response_id``.  The winner is chosen on narrow
    columns with a partial (map-side) aggregate, then the raw rows are
    joined to the winning ids: losing bodies never cross the network, the
    body side needs no second parse, and adaptive execution broadcasts the
    ids when they are small.  Exact copies of a winner are collapsed last.
    """
    # Other bodies have no rank, so they never win.  A filter on the status would parse each body a second time.
    rank = F.when(F.col("status").isin(*LANDED_STATUSES), F.struct("fetched_at", "response_id"))
    winners = (
        classified.select(landing_symbol("symbol").alias("land_symbol"), "snapshot_date", "fetched_at", "response_id", "status")
        .groupBy("land_symbol", "snapshot_date")
        .agg(F.max_by(F.struct("response_id", "status"), rank).alias("w"))
        .where(F.col("w").isNotNull())
        .select("w.response_id", "w.status")
    )
    raw = classified.select("response_id", "symbol", "snapshot_date", "fetched_at", "body")
    landed = raw.join(winners, "response_id")
    return landed.dropDuplicates(["response_id"]).select(
        landing_symbol("symbol").alias("symbol"),
        "snapshot_date", "response_id", "status", "body", "fetched_at",
    )


def decode_quote_payload(df: DataFrame) -> DataFrame:
    """Expose metadata, series size, null bars and notices of each body."""
    p = decode_payload("body")
    series = p.getField(SERIES)
    info = F.coalesce(p.getField("Information"), p.getField("Note"))
    return df.select(
        "*",
        p.getField(META)["2. Symbol"].alias("meta_symbol"),
        p.getField(META)["3. Last Refreshed"].alias("last_refreshed"),
        distinct_key_count(series).alias("series_size"),
        null_value_count(last_wins_entries(series)).alias("null_bars"),
        p.getField("Error Message").alias("error_message"),
        info.alias("information"),
    )


def payload_entries(df: DataFrame, payload: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct date key of each decoded payload (last value
    wins): ``meta_symbol``, ``data_str`` and ``bar`` (a map of field ->
    text, NULL when the bar is JSON null).  No series gives no rows."""
    def rows(p: Column) -> Column:
        meta_symbol = p.getField(META)["2. Symbol"]
        return F.transform(
            last_wins_entries(p.getField(SERIES)),
            lambda e: F.struct(
                meta_symbol.alias("meta_symbol"),
                e["key"].alias("data_str"),
                decode_bar(e["value"]).alias("bar"),
            ),
        )

    exploded = df.select(*keep, F.explode(let(payload, rows)).alias("entry"))
    return exploded.select(*keep, "entry.*")


def series_entries(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Date entries of the bodies in column ``body``, as ``payload_entries`` gives them.

    One pass decodes a body with all its bars.  Only a body with a malformed
    part or a repeated day is decoded again, bar by bar.
    """
    decoded = df.select(*keep, "body", decode_bars("body").alias("decoded"))
    fits, series = F.col("decoded._corrupt_record").isNull(), F.col("decoded").getField(SERIES)
    plain = fits & (series.isNull() | (distinct_key_count(series) == F.size(series)))
    one_by_one = F.transform(
        last_wins_entries(decode_payload("body").getField(SERIES)),
        lambda e: F.struct(e["key"].alias("key"), decode_bar(e["value"]).alias("value")),
    )
    symbol = F.when(fits, F.col("decoded").getField(META)["2. Symbol"]).otherwise(decode_payload("body").getField(META)["2. Symbol"])
    # Made into columns first: a generator would carry the body along to work them out for every entry.
    ready = decoded.select(
        *keep, symbol.alias("meta_symbol"), plain.alias("plain"), series.alias("series"), F.when(~plain, one_by_one).alias("odd")
    )
    entry = F.explode(F.when(F.col("plain"), F.map_entries("series")).otherwise(F.col("odd"))).alias("entry")
    return ready.select(*keep, "meta_symbol", entry).select(
        *keep, "meta_symbol", F.col("entry.key").alias("data_str"), F.col("entry.value").alias("bar")
    )


def unpivot_series(ok_bodies: DataFrame) -> DataFrame:
    """Raw bar strings per date entry of every ok body, nothing dropped."""
    e = series_entries(ok_bodies, keep=("response_id",))
    return e.select(
        "response_id",
        F.col("meta_symbol").alias("symbol"),
        "data_str",
        F.col("bar").isNull().alias("bar_is_null"),
        *[F.col("bar")[k].alias(f"{name}_text") for name, k in BAR_FIELDS],
    )


def drop_missing_days(entries: DataFrame) -> DataFrame:
    """Drop date entries whose whole bar is JSON null; a bar with some NULL
    fields stays."""
    return entries.where(F.col("bar").isNotNull())


def typed_bars(entries: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type the non-null bars of series entries as silver quote columns."""
    bar = F.col("bar")
    d = parse_day("data_str")
    return drop_missing_days(entries).select(
        *keep,
        F.col("meta_symbol").alias("symbol"),
        d.alias("data_referencia"),
        *[parse_price(bar[k]).alias(name) for name, k in BAR_FIELDS[:4]],
        parse_volume(bar["5. volume"]).alias("volume"),
        day_key(d).alias("data_particao"),
    )


SILVER_COLUMNS = ("symbol", "data_referencia", "open", "high", "low", "close", "volume", "data_particao")


def silver_quotes(landed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver quote rows: one per non-null bar of every landed body.

    No dedup and no range check: a day held by several snapshots gives a
    row per snapshot, as the weekly report expects.
    """
    return typed_bars(series_entries(landed, keep=keep), keep=keep).select(*keep, *SILVER_COLUMNS)


def silver_from_payloads(payloads: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver quote rows from bodies already parsed by the JSON reader
    (columns ``Meta Data`` and ``Time Series (Daily)``)."""
    payload = F.struct(F.col(f"`{META}`").alias(META), F.col(f"`{SERIES}`").alias(SERIES))
    return typed_bars(payload_entries(payloads, payload, keep), keep=keep).select(*keep, *SILVER_COLUMNS)


def latest_snapshot_quotes(silver: DataFrame) -> DataFrame:
    """Keep, per (symbol, trading day), the bar of the latest snapshot.

    Needs ``snapshot_date`` and ``response_id`` next to the silver columns.
    A partial aggregate (max_by) keeps one candidate per key and partition
    before the shuffle, so overlapping snapshots shrink map-side.
    """
    rank = F.struct("snapshot_date", "response_id")
    values = F.struct(*[c for c in SILVER_COLUMNS if c not in ("symbol", "data_referencia")])
    return (
        silver.groupBy("symbol", "data_referencia")
        .agg(F.max_by(values, rank).alias("v"))
        .select("symbol", "data_referencia", "v.*")
        .select(*SILVER_COLUMNS)
    )


def weekly_quote_summary(silver: DataFrame, iso_year: bool = False) -> DataFrame:
    """Per symbol and week: mean close and total volume.

    ``ano`` is the calendar year and ``semana`` the ISO week unless
    ``iso_year`` asks for the ISO week-year.  NULL inputs are skipped; NULL
    days form their own group.  A volume too large for its type is NULL and
    leaves the other weeks as they are.
    """
    ano, semana = week_keys("data_referencia", iso_year=iso_year)
    return (
        silver.select("symbol", ano, semana, "close", "volume")
        .groupBy("symbol", "ano", "semana")
        .agg(
            F.avg("close").alias("preco_medio_fechamento_semanal"),
            F.try_sum("volume").cast("bigint").alias("volume_total_semanal"),
        )
    )


def daily_returns(latest: DataFrame) -> DataFrame:
    """Close-to-close return of each trading day against the symbol's
    previous trading day with a close, from deduplicated quotes.

    The window is partitioned by symbol over one row per trading day, so a
    partition is bounded by the calendar, not by how often a symbol was
    fetched.  Days without a close or date are left out.
    """
    from pyspark.sql import Window

    days = latest.where(F.col("close").isNotNull() & F.col("data_referencia").isNotNull())
    w = Window.partitionBy("symbol").orderBy("data_referencia")
    prev = days.select(
        "symbol", "data_referencia", "close",
        F.lag("data_referencia").over(w).alias("previous_day"),
        F.lag("close").over(w).alias("previous_close"),
    )
    ret = F.when(F.col("previous_close") != 0, F.col("close") / F.col("previous_close") - 1)
    return prev.select("symbol", "data_referencia", "previous_day", "close", "previous_close",
                       ret.alias("daily_return"))


def symbol_coverage(silver_with_lineage: DataFrame, latest: DataFrame) -> DataFrame:
    """Per symbol: trading days held, first and last day, snapshots landed,
    the latest snapshot day and how many silver rows repeat an earlier
    snapshot's day."""
    per_rows = silver_with_lineage.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_distinct("response_id").alias("snapshots"),
        F.max("snapshot_date").alias("last_snapshot"),
    )
    per_days = latest.where(F.col("data_referencia").isNotNull()).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trading_days"),
        F.min("data_referencia").alias("first_day"),
        F.max("data_referencia").alias("last_day"),
    )
    return per_rows.join(per_days, "symbol", "left").select(
        "symbol", F.coalesce("trading_days", F.lit(0)).alias("trading_days"), "first_day", "last_day",
        "snapshots", "last_snapshot", "silver_rows",
    )


def exchange_suffix(symbol) -> Column:
    """The market suffix of a symbol ('SA' for 'ZVRT3.SA'); NULL without one."""
    sym = F.col(symbol) if isinstance(symbol, str) else symbol
    return F.nullif(F.regexp_extract(sym, r"\.([A-Za-z0-9]+)$", 1), F.lit(""))


def weekly_exchange_activity(latest: DataFrame) -> DataFrame:
    """Per exchange suffix and week (calendar year, ISO week): symbols
    traded, trading-day rows and total volume of deduplicated quotes.

    A partial aggregate per (exchange, week) feeds the shuffle; the
    distinct symbol count is Spark's two-level distinct aggregation.
    """
    ano, semana = week_keys("data_referencia")
    rows = latest.where(F.col("data_referencia").isNotNull()).select(
        exchange_suffix("symbol").alias("exchange"), ano, semana, "symbol", "volume")
    return rows.groupBy("exchange", "ano", "semana").agg(
        F.count_distinct("symbol").alias("symbols"),
        F.count(F.lit(1)).alias("trading_rows"),
        F.sum("volume").cast("bigint").alias("volume_total"),
    )


def week_key_table(silver: DataFrame) -> DataFrame:
    """Calendar year, ISO week and ISO week-year of every distinct trading day."""
    days = silver.select("data_referencia").where(F.col("data_referencia").isNotNull()).distinct()
    ano, semana = week_keys("data_referencia")
    iso, _ = week_keys("data_referencia", iso_year=True)
    return days.select("data_referencia", ano, semana, iso.alias("ano_iso"))
