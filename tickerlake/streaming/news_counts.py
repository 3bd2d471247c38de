"""Daily news counts kept current from news exports arriving as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import news as N
from tickerlake.schemas import GOLD_DAILY_NEWS, NEWS_EXPORTS
from tickerlake.session import checkpoint_dir, path_exists

ROWS = "export_date date, export_id long, position int, data_particao string, categoria_noticia string"


def merge_exports(exports: DataFrame, rows_path: str) -> None:
    """Add arrived export rows to the stored ones, each (export, position) once.

    Stored rows hold only what the counts need and are partitioned by export
    day.  A batch reads and rewrites the days it brings, however old they are,
    and running it again changes nothing.
    """
    spark = exports.sparkSession
    checkpoint_dir(spark)
    keep = ("export_date", "export_id", "position")
    new = N.silver_news(exports, keep=keep).select(*keep, "data_particao", "categoria_noticia")
    if path_exists(spark, rows_path):
        days = exports.select("export_date").distinct()
        stored = spark.read.schema(ROWS).parquet(rows_path)
        new = new.unionByName(stored.join(days, "export_date", "left_semi"))
    # The checkpoint is read from here on, so the write can replace its source.
    merged = new.dropDuplicates(["export_id", "position"]).checkpoint()
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("export_date").parquet(rows_path)


def start_daily_counts(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                       files_per_batch: int | None = 1, available_now: bool = True):
    """Stream export files (Parquet rows of ``news_exports``) into the daily
    counts table at ``target``, rewritten after each micro-batch.

    The rows counted so far are kept in the folder ``{target}_rows``, so exports
    may arrive in any order and any time later.
    """
    reader = spark.readStream.schema(NEWS_EXPORTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows_path = f"{target.rstrip('/')}_rows"

    def update(batch: DataFrame, _batch_id: int) -> None:
        if batch.isEmpty():
            return
        merge_exports(batch, rows_path)
        counts = N.daily_news_counts(batch.sparkSession.read.schema(ROWS).parquet(rows_path))
        counts.select(*GOLD_DAILY_NEWS.fieldNames()).write.mode("overwrite").parquet(target)

    writer = reader.parquet(source_dir).writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_daily_counts(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(GOLD_DAILY_NEWS).parquet(target)
