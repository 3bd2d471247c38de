"""The deduplicated weekly quote report kept current from arriving quote
responses, late calls included.

State lives in two tables:

- ``winners``, partitioned by a bucket of the landing key's symbol: per
  landing key (normal symbol, snapshot day) the call that currently wins
  (latest ``fetched_at``, then larger ``response_id``) and the report
  partitions its bars occupy;
- ``bars``, partitioned like the report by (bucket of the body's symbol,
  year, block of ISO weeks): the typed non-null bars of the winning
  bodies.  A weekly group (symbol, year, week) always lies in one
  partition, so a partition can be recomputed on its own.

A micro-batch parses only its own bodies.  Keys whose winner changed have
their old bars removed and their new bars added; a call that loses never
wins later, so losers are not kept.  Only the report partitions holding
old or new bars of a changed key are recomputed, from the stored bars of
those partitions (columnar, no JSON), and replace the same partitions of
the report.  Writes go bars, report, winners: a batch replayed after a
failure at any point rebuilds the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.parsing import week_keys
from tickerlake.functions.payload import landing_symbol
from tickerlake.operators import quotes as Q
from tickerlake.schemas import GOLD_WEEKLY_QUOTES, QUOTE_RESPONSES
from tickerlake.session import checkpoint_dir, path_exists

LAND_BUCKET = "land_bucket"
BUCKET = "symbol_bucket"
PARTS = (BUCKET, "part_year", "part_block")
# One marker row per rewritten partition keeps the partition present when
# all of its rows go away; without it a dynamic overwrite would leave the
# old partition in place.
MARKER = "_partition_marker"
KEY = ["land_symbol", "snapshot_date"]


def symbol_bucket(symbol, buckets: int) -> F.Column:
    """Stable bucket of a symbol."""
    return F.pmod(F.xxhash64(symbol), F.lit(buckets)).cast("int")


def weekly_latest(responses: DataFrame) -> DataFrame:
    """Weekly report with each trading day taken from its latest snapshot."""
    landed = Q.select_landing_winners(Q.classify_quote_responses(responses))
    silver = Q.silver_quotes(landed, keep=("snapshot_date", "response_id"))
    return Q.weekly_quote_summary(Q.latest_snapshot_quotes(silver))


def _part_key(bucket, year, block) -> F.Column:
    """Text key of a report partition; NULL week keys stay distinguishable."""
    return F.concat_ws("/", bucket.cast("string"), F.coalesce(year.cast("string"), F.lit("-")),
                       F.coalesce(block.cast("string"), F.lit("-")))


def _part_cols(buckets: int, weeks_per_part: int) -> list[F.Column]:
    """Partition columns of a row holding ``symbol``, ``ano`` and ``semana``."""
    return [
        symbol_bucket("symbol", buckets).alias(BUCKET),
        F.col("ano").alias("part_year"),
        F.floor((F.col("semana") - 1) / F.lit(weeks_per_part)).cast("int").alias("part_block"),
    ]


def _write(df: DataFrame, path: str, parts) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


def _with_markers(df: DataFrame, parts: DataFrame) -> DataFrame:
    """Add one marker row per partition listed in ``parts`` (the partition columns)."""
    fill = [F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields if f.name not in PARTS]
    markers = parts.select(*fill, *PARTS)
    return df.withColumn(MARKER, F.lit(False)).unionByName(markers.withColumn(MARKER, F.lit(True)))


def merge_weekly_batch(batch: DataFrame, state: str, target: str, buckets: int,
                       weeks_per_part: int = 13) -> None:
    """Fold one micro-batch of responses into the state and the report."""
    spark = batch.sparkSession
    checkpoint_dir(spark)
    winners_path, bars_path = f"{state}/winners", f"{state}/bars"
    rank = F.struct("fetched_at", "response_id")

    fresh = (
        Q.select_landing_winners(Q.classify_quote_responses(batch))
        .withColumnRenamed("symbol", "land_symbol")
        .withColumn(LAND_BUCKET, symbol_bucket("land_symbol", buckets))
    )
    touched = [r[0] for r in fresh.select(LAND_BUCKET).distinct().collect()]
    if not touched:
        return
    parts_type = "array<struct<symbol_bucket:int,part_year:int,part_block:int>>"
    cand = fresh.select(*KEY, "fetched_at", "response_id", F.lit(None).cast(parts_type).alias("parts"),
                        LAND_BUCKET, F.lit(True).alias("is_new"))
    if path_exists(spark, winners_path):
        old = spark.read.parquet(winners_path).where(F.col(LAND_BUCKET).isin(touched))
        cand = cand.unionByName(old.select(*KEY, "fetched_at", "response_id", "parts", LAND_BUCKET,
                                           F.lit(False).alias("is_new")))
    # Per key: the winner, and the partitions the previous winner's bars hold.
    best = (
        cand.groupBy(*KEY, LAND_BUCKET)
        .agg(
            F.max_by(F.struct("fetched_at", "response_id", "is_new"), rank).alias("w"),
            F.max(F.when(~F.col("is_new"), F.col("parts"))).alias("old_parts"),
        )
        .checkpoint(eager=True)
    )
    changed = best.where("w.is_new").select(*KEY, F.col("w.response_id").alias("response_id"), "old_parts")
    won = fresh.join(changed.select(*KEY, "response_id"), [*KEY, "response_id"], "left_semi")
    ano, semana = week_keys("data_referencia")
    new_bars = (
        Q.silver_quotes(won, keep=(*KEY, "response_id"))
        .select("*", ano, semana)
        .select("*", *_part_cols(buckets, weeks_per_part))
        .drop("ano", "semana")
        .checkpoint(eager=True)
    )
    new_parts = new_bars.groupBy(*KEY).agg(
        F.array_distinct(F.collect_list(F.struct(*PARTS))).alias("new_parts"))
    affected = (
        changed.select(F.explode_outer("old_parts").alias("p")).where(F.col("p").isNotNull())
        .select("p.*")
        .unionByName(new_bars.select(*PARTS))
        .distinct()
    )
    keys = [r[0] for r in affected.select(_part_key(*[F.col(c) for c in PARTS])).collect()]
    if keys:
        in_parts = _part_key(*[F.col(c) for c in PARTS]).isin(keys)
        kept = None
        if path_exists(spark, bars_path):
            kept = (
                spark.read.parquet(bars_path).where(in_parts & ~F.col(MARKER)).drop(MARKER)
                .join(changed.select(*KEY), KEY, "left_anti")
            )
        bars = new_bars if kept is None else kept.unionByName(new_bars)
        # Dealt anew, or the task that read most of the stored bars would write them as the largest files,
        # which the next batch would again read in one task.
        dealt = _with_markers(bars, affected).hint("rebalance", *PARTS)
        _write(dealt.checkpoint(eager=True), bars_path, PARTS)

        stored = spark.read.parquet(bars_path).where(in_parts & ~F.col(MARKER))
        weekly = Q.weekly_quote_summary(Q.latest_snapshot_quotes(stored))
        weekly = weekly.select("*", *_part_cols(buckets, weeks_per_part))
        _write(_with_markers(weekly, affected), target, PARTS)

    winners = (
        best.join(new_parts, KEY, "left")
        .select(*KEY, "w.fetched_at", "w.response_id",
                F.when(F.col("w.is_new"), F.col("new_parts")).otherwise(F.col("old_parts")).alias("parts"),
                LAND_BUCKET)
    )
    _write(winners, winners_path, [LAND_BUCKET])


def start_weekly_latest(spark: SparkSession, source_dir: str, state: str, target: str,
                        checkpoint: str, buckets: int = 16, weeks_per_part: int = 13,
                        files_per_batch: int | None = 1, available_now: bool = True):
    """Stream response files (Parquet rows of ``quote_responses``) into the
    weekly report at ``target``, keeping winners and bars under ``state``."""
    reader = spark.readStream.schema(QUOTE_RESPONSES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source = reader.parquet(source_dir)
    writer = (
        source.writeStream.foreachBatch(
            lambda df, _batch_id: merge_weekly_batch(df, state, target, buckets, weeks_per_part)
        )
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_weekly_latest(spark: SparkSession, target: str) -> DataFrame:
    rows = spark.read.parquet(target).where(~F.col(MARKER))
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in GOLD_WEEKLY_QUOTES.fields])
