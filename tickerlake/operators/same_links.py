"""Links that lead to the same article, whatever their tracking parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _site(link: Column) -> Column:
    return F.substring_index(F.substring_index(link, "?", 1), "/", 3)


def _parameters(link: Column) -> Column:
    """The parts after '?', split at '&'; none without a '?'."""
    return F.when(link.contains("?"), F.split(F.substr(link, F.instr(link, "?") + 1), "&")).otherwise(F.array().cast("array<string>"))


def _name(part: Column) -> Column:
    return F.substring_index(part, "=", 1)


def _build(link: Column, parts: Column) -> Column:
    base = F.substring_index(link, "?", 1)
    return F.when(F.size(parts) > 0, F.concat(base, F.lit("?"), F.array_join(parts, "&"))).otherwise(base)


def idle_parameters(links: DataFrame, least_share: float = 0.95) -> DataFrame:
    """``site`` and ``name`` of the parameters that never change the article.

    ``links`` has ``link`` and ``title``.  Links that differ only in one parameter's
    value form a group.  A parameter is idle if, of its groups with two values or more, at
    least ``least_share`` have a single title.  Groups are only aggregated, so one
    may hold any number of links.
    """
    parts = links.select("link", "title", F.posexplode(_parameters(F.col("link"))).alias("k", "part"))
    name = _name(F.col("part"))
    others = F.transform(_parameters(F.col("link")), lambda p, i: F.when(i == F.col("k"), name).otherwise(p))
    groups = parts.groupBy(_site(F.col("link")).alias("site"), name.alias("name"), "k", _build(F.col("link"), others).alias("rest")).agg(
        (F.min("part") != F.max("part")).alias("varied"), (F.min("title") == F.max("title")).alias("same")
    )
    shares = groups.where("varied").groupBy("site", "name").agg(F.avg(F.col("same").cast("int")).alias("share"))
    return shares.where(F.col("share") >= least_share).select("site", "name")


def merge_links(links: DataFrame, idle: DataFrame) -> DataFrame:
    """Each link left once idle parameters are removed, with the number of distinct links
    (``n_links``) and of rows (``n_rows``) it stands for."""
    counted = links.groupBy("link").agg(F.count("*").alias("n")).withColumn("site", _site(F.col("link")))
    names = idle.groupBy("site").agg(F.collect_set("name").alias("idle"))
    kept = F.filter(_parameters(F.col("link")), lambda p: ~F.coalesce(F.array_contains("idle", _name(p)), F.lit(False)))
    merged = counted.join(names, "site", "left").select(_build(F.col("link"), kept).alias("link"), "n")
    return merged.groupBy("link").agg(F.count("*").alias("n_links"), F.sum("n").alias("n_rows"))
