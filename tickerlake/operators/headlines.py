"""Words that fill the headlines of a week."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Weeks before a week that tell how often its words are expected.
WEEKS_BEFORE = 4


@F.pandas_udf(StringType())
def _composed(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def headline_words(headline: Column) -> Column:
    """Distinct words: runs of letters, marks and digits, in lower case and with
    composed accents."""
    words = F.regexp_extract_all(F.lower(headline), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))
    return F.array_distinct(F.split(_composed(F.array_join(words, " ")), " "))


def headline_word_trends(articles: DataFrame) -> DataFrame:
    """Articles of each week whose headline has a word, and how many were expected.

    ``articles`` has one row per article; those without a day or headline are left
    out.  Weeks start on Monday.  ``expected`` carries the word's share in the four
    calendar weeks before over to the week; it is NULL if they have no articles.
    """
    monday = F.date_trunc("week", F.col("data_particao").cast("date")).cast("date")
    news = articles.where("data_particao is not null and titulo_noticia is not null").select(monday.alias("semana_inicio"), "titulo_noticia")
    day = F.unix_date("semana_inicio")
    before = (-7 * WEEKS_BEFORE, -7)
    # One row per week, hence a window over all of them.
    weeks = news.groupBy("semana_inicio").agg(F.count("*").alias("articles"))
    weeks = weeks.withColumn("articles_before", F.sum("articles").over(Window.orderBy(day).rangeBetween(*before)))
    words = news.select("semana_inicio", F.explode(headline_words(F.col("titulo_noticia"))).alias("palavra")).where("palavra != ''")
    counts = words.groupBy("semana_inicio", "palavra").agg(F.count("*").alias("total_noticias"))
    seen = F.coalesce(F.sum("total_noticias").over(Window.partitionBy("palavra").orderBy(day).rangeBetween(*before)), F.lit(0))
    return counts.withColumn("seen", seen).join(weeks, "semana_inicio").select(
        "semana_inicio", "palavra", "total_noticias", (F.col("articles") * F.col("seen") / F.col("articles_before")).alias("expected")
    )
