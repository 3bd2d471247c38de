"""Quote reports over the raw ``quote_responses`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.payload import invalid_detail, landing_symbol
from tickerlake.functions.parsing import day_key, parse_day, parse_price, parse_volume
from tickerlake.operators import quotes as Q
from tickerlake.session import use_utc
from tickerlake.sources.tables import read_table


def classified_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every response with its status (repeats of a response kept)."""
    use_utc(spark)
    return Q.classify_quote_responses(read_table(spark, data_dir, "quote_responses"))


def _once(df: DataFrame, *key: str) -> DataFrame:
    """Collapse the outputs of exact repeated responses.

    Repeats are whole-row copies, so their outputs are identical too;
    deduplicating the (narrow) output instead of the input keeps response
    bodies out of the shuffle.
    """
    return df.dropDuplicates(list(key or ("response_id",)))


def landed_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bodies landing would write: one per normal symbol and snapshot day."""
    return Q.select_landing_winners(classified_responses(spark, data_dir))


def silver_with_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver quote rows tied to the snapshot and response they came from."""
    return Q.silver_quotes(landed_bodies(spark, data_dir), keep=("snapshot_date", "response_id"))


def classify_quote_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every distinct response: what landing and monitoring act on."""
    return _once(classified_responses(spark, data_dir).select("response_id", "status"))


def response_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per response: landed or not, what the monitor counts, whether it fails."""
    return _once(Q.response_policy(classified_responses(spark, data_dir)))


def parse_quote_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded metadata, series size, null bars and notices of readable bodies."""
    df = classified_responses(spark, data_dir).where(F.col("status") != "invalid")
    return _once(Q.decode_quote_payload(df).select(
        "response_id", "meta_symbol", "last_refreshed", "series_size", "null_bars",
        "error_message", "information",
    ))


def unpivot_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per date entry of every ok body, with the raw bar strings."""
    ok = classified_responses(spark, data_dir).where(F.col("status") == "ok")
    return _once(Q.unpivot_series(ok), "response_id", "data_str")


def silver_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed silver quote rows from every landed body, all snapshot days."""
    return Q.silver_quotes(landed_bodies(spark, data_dir))


def weekly_quote_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold weekly report: snapshots counted repeatedly, calendar year + ISO week."""
    return Q.weekly_quote_summary(silver_quotes(spark, data_dir))


def latest_snapshot_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver quotes with each (symbol, day) taken from its latest snapshot."""
    return Q.latest_snapshot_quotes(silver_with_lineage(spark, data_dir))


def weekly_quote_summary_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly report with each trading day counted once (latest snapshot)."""
    return Q.weekly_quote_summary(latest_snapshot_quotes(spark, data_dir))


def weekly_quote_summary_iso_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly report keyed by ISO week-year and week; repeats still counted."""
    return Q.weekly_quote_summary(silver_quotes(spark, data_dir), iso_year=True)


def weekly_quote_summary_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly report with both corrections: latest snapshot and ISO week-year."""
    return Q.weekly_quote_summary(latest_snapshot_quotes(spark, data_dir), iso_year=True)


def week_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year and week keys of every distinct trading day in silver."""
    return Q.week_key_table(silver_quotes(spark, data_dir))


def _ok_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series entries of ok bodies; repeats are harmless to distinct values."""
    ok = classified_responses(spark, data_dir).where(F.col("status") == "ok")
    return Q.series_entries(ok)


def parse_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw bar value with its cleaned price and volume."""
    bars = _ok_entries(spark, data_dir).where(F.col("bar").isNotNull())
    fields = F.array(*[F.col("bar")[k] for _, k in Q.BAR_FIELDS])
    raw = bars.select(F.explode(fields).alias("raw")).where(F.col("raw").isNotNull())
    return raw.distinct().select("raw", parse_price("raw").alias("price"), parse_volume("raw").alias("volume"))


def parse_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct date key of ok series with its date and day key."""
    keys = _ok_entries(spark, data_dir).select(F.col("data_str").alias("raw")).distinct()
    d = parse_day("raw")
    return keys.select("raw", d.alias("day"), day_key(d).alias("day_key"))


def symbol_mismatch_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ok responses whose symbol is not normal or differs from the body's."""
    ok = classified_responses(spark, data_dir).where(F.col("status") == "ok")
    d = Q.decode_quote_payload(ok)
    normal = landing_symbol("symbol")
    meta = F.col("meta_symbol")
    kind = (
        F.when(meta.isNull() | (normal != meta), F.lit("meta_differs"))
        .when(F.col("symbol") != normal, F.lit("request_not_normalised"))
    )
    return _once(d.select("response_id", "symbol", "meta_symbol", kind.alias("kind")).where(
        F.col("kind").isNotNull()
    ))


def quarantine_bad_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses that cannot be landed (invalid, error, empty) with the reason."""
    bad = classified_responses(spark, data_dir).where(F.col("status").isin("invalid", "error", "empty"))
    d = Q.decode_quote_payload(bad)
    status = F.col("status")
    detail = (
        F.when(status == "error", F.col("error_message"))
        .when(status == "invalid", invalid_detail("body"))
    )
    return _once(d.select("response_id", "symbol", "snapshot_date", "status", detail.alias("detail")))


def failed_landing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol-days requested but never answered with a landable body."""
    df = classified_responses(spark, data_dir).select(
        landing_symbol("symbol").alias("symbol"), "snapshot_date", "response_id",
        "status", "fetched_at",
    )
    last = F.max_by(F.struct("status", "fetched_at"), F.struct("fetched_at", "response_id"))
    return (
        df.groupBy("symbol", "snapshot_date")
        .agg(
            F.count_distinct("response_id").alias("attempts"),
            F.count_if(F.col("status").isin("ok", "no_series")).alias("good"),
            last.alias("last"),
        )
        .where(F.col("good") == 0)
        .select("symbol", "snapshot_date", "attempts",
                F.col("last.status").alias("last_status"),
                F.col("last.fetched_at").alias("last_fetched_at"))
    )


def invalid_quote_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed non-null bars that would enter silver with a bad date, missing
    values or inconsistent prices; the first failing reason is reported."""
    landed = landed_bodies(spark, data_dir)
    entries = Q.series_entries(landed, keep=("symbol", "snapshot_date"))
    typed = Q.typed_bars(
        entries.withColumnRenamed("symbol", "land_symbol"), keep=("land_symbol", "snapshot_date", "data_str", "meta_symbol"),
    )
    o, h, l, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))
    reason = (
        F.when(F.col("data_referencia").isNull(), F.lit("bad_date"))
        .when(o.isNull() | h.isNull() | l.isNull() | c.isNull() | v.isNull(), F.lit("missing_value"))
        .when((l > h) | (o < l) | (o > h) | (c < l) | (c > h), F.lit("price_order"))
    )
    return typed.select(
        F.col("land_symbol").alias("symbol"), "snapshot_date", "data_str", "meta_symbol",
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def snapshot_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (symbol, day): snapshots holding it and distinct bar versions."""
    silver = silver_quotes(spark, data_dir)
    version = F.struct("open", "high", "low", "close", "volume")
    return (
        silver.groupBy("symbol", "data_referencia")
        .agg(
            F.count(F.lit(1)).alias("n_snapshots"),
            F.count_distinct(version).alias("n_versions"),
        )
    )


def restated_quote_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading days whose bar changed between snapshots, first and last close."""
    silver = silver_with_lineage(spark, data_dir).where(F.col("data_referencia").isNotNull())
    rank = F.struct("snapshot_date", "response_id")
    version = F.struct("open", "high", "low", "close", "volume")
    return (
        silver.groupBy("symbol", "data_referencia")
        .agg(
            F.min_by(F.struct("snapshot_date", "close"), rank).alias("first"),
            F.max_by(F.struct("snapshot_date", "close"), rank).alias("last"),
            F.count_distinct(version).alias("n_versions"),
        )
        .where(F.col("n_versions") >= 2)
        .select("symbol", "data_referencia",
                F.col("first.snapshot_date").alias("first_snapshot"),
                F.col("last.snapshot_date").alias("last_snapshot"),
                F.col("first.close").alias("first_close"),
                F.col("last.close").alias("last_close"),
                "n_versions")
    )


def lake_volume_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot day: landed files, date keys held, silver rows they give."""
    landed = Q.decode_quote_payload(landed_bodies(spark, data_dir))
    return (
        landed.groupBy("snapshot_date")
        .agg(
            F.count(F.lit(1)).alias("landed_files"),
            F.coalesce(F.sum("series_size"), F.lit(0)).cast("bigint").alias("date_keys"),
            F.coalesce(F.sum(F.col("series_size") - F.col("null_bars")), F.lit(0)).cast("bigint").alias("silver_rows"),
        )
    )


def daily_quote_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily close-to-close returns per symbol from deduplicated quotes."""
    return Q.daily_returns(latest_snapshot_quotes(spark, data_dir))


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: trading days held, date range, snapshots and repeats."""
    lineage = silver_with_lineage(spark, data_dir)
    return Q.symbol_coverage(lineage, Q.latest_snapshot_quotes(lineage))


def weekly_exchange_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exchange suffix and week: symbols traded, rows and total volume."""
    return Q.weekly_exchange_activity(latest_snapshot_quotes(spark, data_dir))
