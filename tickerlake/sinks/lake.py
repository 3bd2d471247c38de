"""Writers of the lake.

Landing a quote body replaces the file of its key only, and news exports use
dynamic partition overwrite, so history stays.  Silver and gold writes use static
overwrite and replace the whole table, so stale partitions disappear.  The
mode is set on every write, never on the session.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tickerlake.functions.extended_json import to_extended_json
from tickerlake.sources.quote_store import write_bodies


def _quote_root(root: str) -> str:
    return f"{root.rstrip('/')}/stock_data"


def _news_root(root: str) -> str:
    return f"{root.rstrip('/')}/news_data"


def write_bronze_quotes(landed: DataFrame, root: str) -> None:
    """Land winning bodies unchanged, one file per symbol and snapshot day.

    ``landed`` holds one row per (symbol, snapshot_date) with the ``body``
    text.  Only the keys present are replaced.  The partition count is fixed
    (the session's shuffle partitions) because every key is its own small file:
    merging partitions would only serialise file creation into fewer tasks.
    """
    n = int(landed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    day = F.date_format("snapshot_date", "yyyy-MM-dd").alias("snapshot_date")
    write_bodies(landed.select("symbol", day, "body").repartition(n, "symbol", "snapshot_date"), _quote_root(root))


def write_bronze_news(docs: DataFrame, root: str, day: dt.date) -> bool:
    """Export the whole collection as day ``day``'s bronze news file.

    Documents are written as JSON Lines in Extended JSON (``$oid``,
    ``$date``), replacing an earlier export of the same day only.  An empty
    collection writes nothing and returns False.
    """
    if docs.isEmpty():
        return False
    oid, date = to_extended_json("_id", "data_coleta")
    out = docs.select(
        oid, "titulo", "link", "categoria", "fonte", date,
        F.lit(day.isoformat()).alias("export_date"),
    )
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("export_date")
        .json(_news_root(root))
    )
    return True


def write_bronze_exports(exports: DataFrame, root: str) -> None:
    """Land earlier exports (``export_date``, ``export_id``, ``position``,
    ``doc`` text) as JSON Lines per export day, documents in position order."""
    out = (
        exports.select(
            F.col("doc").alias("value"),
            F.date_format("export_date", "yyyy-MM-dd").alias("export_date"),
            "export_id", "position",
        )
        # Ranges, so that one export day is written by several tasks in order.
        .repartitionByRange("export_date", "export_id", "position")
        .sortWithinPartitions("export_date", "export_id", "position")
        .select("value", "export_date")
    )
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("export_date")
        .text(_news_root(root))
    )


def write_silver(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a whole silver table, partitioned by ``data_particao``.

    A rebalance on the day key lets adaptive execution split a day that
    holds a large share of the rows into several files and merge small days,
    instead of sending each day to a single task.
    """
    (
        df.hint("rebalance", "data_particao")
        .write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("data_particao")
        .save(path)
    )


def write_gold(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a whole gold table (unpartitioned)."""
    df.hint("rebalance").write.format(fmt).mode("overwrite").save(path)


def replace_collection(docs: DataFrame, path: str, fmt: str = "parquet",
                       exists: bool | None = None) -> dict:
    """Replace the news collection with ``docs``; keep it when ``docs`` is empty.

    The batch is checkpointed first, so it can never read the files being
    replaced.  Returns the number of documents removed and inserted.
    """
    spark = docs.sparkSession
    if docs.isEmpty():
        return {"removed": 0, "inserted": 0, "skipped": True}
    from tickerlake.session import checkpoint_dir, path_exists
    from tickerlake.sources.bronze import scan_news_collection

    checkpoint_dir(spark)
    batch = docs.checkpoint(eager=True)
    removed = 0
    if exists is None:
        exists = path_exists(spark, path)
    if exists:
        removed = scan_news_collection(spark, path, fmt).count()
    obs = Observation("inserted")
    batch.observe(obs, F.count(F.lit(1)).alias("n")).write.format(fmt).mode("overwrite").save(path)
    return {"removed": removed, "inserted": obs.get["n"], "skipped": False}


def append_volume_metrics(metrics: DataFrame, target: str | None, fmt: str = "parquet", **options) -> None:
    """Append metric rows in one write; earlier rows are never rewritten.

    ``fmt`` and ``options`` pass through to the writer, so a database table
    works too (``fmt="jdbc"``, ``url=..., dbtable="volume_metrics"`` and
    ``target=None``).
    """
    writer = metrics.write.format(fmt).mode("append").options(**options)
    writer.save(target) if target is not None else writer.save()
