"""Licence notices in documents, by family.

A logistic regression over hashed word n-grams assigns each paragraph to a
licence family or to none.  It learns the families from their usual notices and
"none" from paragraphs of the corpus itself; the chance needed for a family is
calibrated on further such paragraphs.  A prediction then has to be confirmed by
comparing the paragraph's words with the family's notices.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Usual short notices of each licence family.
NOTICES = {
    "apache": ("Licensed under the Apache License, Version 2.0.", "You may not use this file except in compliance with the Apache License.", "SPDX-License-Identifier: Apache-2.0"),
    "bsd": ("Released under the BSD 3-Clause License.", "Redistribution and use in source and binary forms, with or without modification, are permitted.", "SPDX-License-Identifier: BSD-3-Clause"),
    "cc-by": ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "Licensed under CC BY 4.0."),
    "cc-by-nc": ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "Licensed under CC BY-NC 4.0."),
    "cc-by-sa": ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "Licensed under CC BY-SA 4.0."),
    "gpl": ("This work is licensed under the GNU General Public License, version 3.", "This program is free software: you can redistribute it and modify it under the terms of the GNU General Public License.", "SPDX-License-Identifier: GPL-3.0"),
    "lgpl": ("Licensed under the GNU Lesser General Public License, version 3.", "SPDX-License-Identifier: LGPL-3.0"),
    "mit": ("Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.", "SPDX-License-Identifier: MIT"),
    "mpl": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "SPDX-License-Identifier: MPL-2.0"),
}
#: Words of a legal notice; paragraphs with one don't serve as examples of "none".
LEGAL = r"(?i)licen[cs]|copyright|redistribut|permission|creative commons"
NONE = "none"


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def with_terms(paragraphs: DataFrame) -> DataFrame:
    """Add ``words`` of ``text``, and ``terms``: the words and word pairs."""
    words = paragraphs.withColumn("words", words_of(F.col("text")))
    pairs = F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return words.withColumn("terms", F.concat("words", pairs))


def paragraphs_of(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``paragraph`` (from 0) and ``text`` of every non-blank line."""
    lines = docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(text_col, "\n")).alias("paragraph", "text"))
    return lines.where(F.trim("text") != "")


def find_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", examples: int = 4000, false_alarms: float = 0.001, least_overlap: float = 0.6
) -> DataFrame:
    """``id_col``, ``paragraph``, ``family``, ``chance`` and ``overlap`` of each notice.

    ``examples`` bounds the corpus paragraphs used for fitting, and as many more
    for calibration; hashes of the text choose them.  ``false_alarms``
    is the share of ordinary paragraphs that may pass the calibrated chance, and
    ``least_overlap`` the part of a notice's words that a paragraph must hold.
    Every paragraph of every text is classified.  NULL and empty texts have no
    paragraphs; repeated rows and NULL ids keep their rows; other columns are
    ignored.
    """
    spark = docs.sparkSession
    every = paragraphs_of(docs, id_col, text_col)
    plain = every.where(~F.col("text").rlike(LEGAL)).select("text", F.xxhash64("text").alias("h"))
    # Most paragraphs drop out by their hash before the sort.
    share = min(1.0, 4 * examples / max(docs.count(), 1))
    plain = plain.where(F.pmod("h", F.lit(1 << 40)) < int(share * (1 << 40))).orderBy("h").limit(2 * examples)
    ordinary = with_terms(spark.createDataFrame([(r.text, k % 2) for k, r in enumerate(plain.collect())], "text string, half int"))
    families = sorted(NOTICES)
    notices = with_terms(spark.createDataFrame([(n, f, float(k)) for k, f in enumerate(families) for n in NOTICES[f]], "text string, family string, label double"))
    none = float(len(families))
    # The few notices weigh as much together as the ordinary paragraphs.
    train = notices.select("terms", "label", F.lit(examples / 20.0).alias("weight")).union(ordinary.where("half = 0").select("terms", F.lit(none), F.lit(1.0)))
    # So few rows fit in one task, which saves a shuffle for every step of the fit.
    tf = HashingTF(inputCol="terms", outputCol="features", numFeatures=1 << 14, binary=True)
    model = Pipeline(stages=[tf, LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=40, family="multinomial")]).fit(train.coalesce(1))

    def classified(table: DataFrame) -> DataFrame:
        chances = vector_to_array("probability")
        scored = model.transform(table).withColumn("chances", F.slice(chances, 1, len(families)))
        return scored.withColumn("chance", F.array_max("chances")).withColumn("best", F.array_position("chances", F.col("chance")).cast("int"))

    level = classified(ordinary.where("half = 1")).agg(F.percentile("chance", F.lit(1 - false_alarms))).first()[0]
    likely = classified(with_terms(every)).where(F.col("chance") > F.greatest(F.lit(level or 0.0), F.lit(0.5)))
    known = F.array(*[F.lit(f) for f in families])
    texts = F.create_map(*[x for f in families for x in (F.lit(f), F.array(*[F.array(*[F.lit(w) for w in _plain_words(n)]) for n in NOTICES[f]]))])
    named = likely.withColumn("family", F.element_at(known, F.col("best")))
    overlap = F.array_max(F.transform(texts[F.col("family")], lambda n: F.size(F.array_intersect(n, F.col("words"))) / F.size(F.array_distinct(n))))
    return named.withColumn("overlap", overlap).where(F.col("overlap") >= least_overlap).select(F.col("id").alias(id_col), "paragraph", "family", "chance", "overlap")


def _plain_words(notice: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in notice.lower()).split()
