"""Symbols named in headlines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.parsing import parse_symbol_code

_BETWEEN_WORDS = r"[^\p{L}\p{Nd}]+"


def listed_codes(responses: DataFrame) -> DataFrame:
    """``code`` of every symbol asked for: upper case, without the exchange suffix."""
    return responses.select(parse_symbol_code("symbol").alias("code")).where(F.col("code").rlike(r"[\p{L}\p{Nd}]")).distinct()


def symbol_mentions(news: DataFrame, codes: DataFrame, text_col: str = "headline") -> DataFrame:
    """One row, with its ``symbol``, for each row of ``news`` and code that its text names.

    A text names a code if it holds it in any case with no letter or digit directly
    before or after; codes that overlap all count.  Every code has a word, and a text
    that names the code has that word too, so texts and codes meet in a hash join on
    it, and only codes with other marks are searched for.
    """
    def words(text: Column) -> Column:
        return F.filter(F.split(F.lower(text), _BETWEEN_WORDS), lambda w: w != "")

    keyed = codes.select(F.col("code").alias("symbol"), words(F.col("code"))[0].alias("word"))
    found = news.withColumn("word", F.explode(F.array_distinct(words(F.col(text_col))))).join(keyed, "word")
    code = F.lower("symbol")
    edge = F.concat(F.lit(r"(?<![\p{L}\p{Nd}])\Q"), code, F.lit(r"\E(?![\p{L}\p{Nd}])"))
    return found.where((code == F.col("word")) | F.regexp_like(F.lower(text_col), edge)).drop("word")
