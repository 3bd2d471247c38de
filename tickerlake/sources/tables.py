"""Raw input tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.schemas import RAW_TABLES


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with its declared column types.

    Only declared columns are selected, so the scan's ReadSchema holds just
    the columns a query later keeps after Catalyst prunes the projection.
    """
    schema = RAW_TABLES[name]
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
