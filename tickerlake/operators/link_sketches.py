"""Distinct article links of any span of months, from one stored sketch per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: 2^14 registers: a standard error of 0.8 %, and 16 kB for a busy day.
REGISTERS_LOG2 = 14


def daily_link_sketches(silver: DataFrame) -> DataFrame:
    """``data_particao`` and ``sketch`` of its links; sketches of days can be merged."""
    links = silver.where("data_particao is not null and link_noticia is not null")
    return links.groupBy("data_particao").agg(F.hll_sketch_agg("link_noticia", REGISTERS_LOG2).alias("sketch"))


def distinct_links_by_period(sketches: DataFrame) -> DataFrame:
    """Estimated distinct links from ``first_month`` to ``last_month``, for each pair
    of months with news.

    Sketches are merged by month, then from every first month onwards, so a span
    costs one merge more than the span a month shorter.
    """
    month = F.trunc(F.col("data_particao").cast("date"), "month")
    months = sketches.groupBy(month.alias("last_month")).agg(F.hll_union_agg("sketch").alias("sketch"))
    # One row per calendar month, hence a window over all of them.
    up_to = F.collect_list("last_month").over(Window.orderBy("last_month"))
    spans = months.withColumn("months", up_to).select("last_month", "sketch", F.explode("months").alias("first_month"))
    merged = F.hll_union_agg("sketch").over(Window.partitionBy("first_month").orderBy("last_month"))
    return spans.select("first_month", "last_month", F.hll_sketch_estimate(merged).cast("double").alias("approx_links"))
