"""Language identification with error-correcting output codes.

Every language has a codeword.  One binary classifier per bit, over hashed byte
trigrams, predicts on which side of that bit a text lies; the language whose
codeword loses least, weighted by how reliable each bit is, wins.  When the
runner-up loses hardly more, the text is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Hash buckets of the trigrams.
BUCKETS = 1 << 16
UNDETERMINED = "und"


@dataclass
class LanguageCodes:
    """Fitted classifiers: one row of ``codes`` and ``names`` per language."""

    names: list[str]
    codes: np.ndarray = field(repr=False)
    weights: np.ndarray = field(repr=False)
    reliability: np.ndarray = field(repr=False)


def trigrams(text: str) -> np.ndarray:
    """Hash bucket of every byte trigram of the lower-cased text."""
    b = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    return ((b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA77) + b[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(16)).astype(np.int64)


def codewords(languages: int) -> np.ndarray:
    """A +-1 matrix, one row per language, no two columns alike or opposite.

    Up to seven languages get every way to split them in two; more get a fixed
    pseudo-random code about ten times as long as the shortest possible one.
    """
    if languages <= 7:
        splits = range(1, 1 << max(languages - 1, 0))
        return np.array([[1 if s >> k & 1 else -1 for s in splits] for k in range(languages)]).reshape(languages, len(splits))
    rng = np.random.default_rng(7)
    return rng.choice([-1, 1], size=(languages, int(10 * np.ceil(np.log2(languages)))))


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageCodes:
    """Fit on every row that has a text and a language.

    The only thing gathered is a count for each language and trigram bucket,
    so the size of the table does not matter.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                grams = trigrams(text.as_py())
                total = seen.setdefault(lang.as_py(), np.zeros(BUCKETS, np.int64))
                np.add.at(total, grams, 1) if len(grams) < 2000 else np.add(total, np.bincount(grams, minlength=BUCKETS), out=total)
        for lang, total in seen.items():
            grams = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(total[grams])], ["lang", "gram", "n"])

    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    counts = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counts["lang"].unique())
    share = np.full((len(names), BUCKETS), 0.5)
    for k, name in enumerate(names):
        own = counts[counts["lang"] == name]
        share[k, own["gram"]] += own["n"]
    share /= share.sum(axis=1, keepdims=True)
    codes = codewords(len(names))
    weights = np.empty((BUCKETS, codes.shape[1]), np.float32)
    for bit in range(codes.shape[1]):
        yes = codes[:, bit] > 0
        weights[:, bit] = np.log(share[yes].mean(axis=0)) - np.log(share[~yes].mean(axis=0))
    # A bit is as reliable as its margin on the language it finds hardest.
    margins = (share @ weights) * codes
    return LanguageCodes(names, codes, weights, np.maximum(margins.min(axis=0, initial=np.inf), 1e-3))


def decode_language(model: LanguageCodes, text: str | None, ambiguous_below: float = 0.2) -> tuple[str, float, bool]:
    """Language, probability-like score and ambiguity of one text."""
    if not model.names or not text or not any(c.isalpha() for c in text):
        return UNDETERMINED, 0.0, True
    if len(model.names) == 1:
        return model.names[0], 1.0, False
    votes = model.weights[trigrams(text)].mean(axis=0, dtype=np.float64)
    loss = np.logaddexp(0, -4 * model.codes * votes / model.reliability) @ (model.reliability / model.reliability.sum())
    best, other = np.partition(loss, 1)[:2]
    chance = np.exp(-4 * (loss - best))
    return model.names[int(loss.argmin())], float(1 / chance.sum()), bool(other - best < ambiguous_below)


def language_column(spark: SparkSession, model: LanguageCodes, text: Column) -> Column:
    """Struct of ``lang`` (string), ``score`` (0 to 1) and ``ambiguous``.

    ``lang`` is ``und``, with score 0, for NULL, for a text without any letter,
    and for every text when the model was fitted on no rows.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, ambiguous boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        found = [decode_language(shared.value, t) for t in texts]
        return pd.DataFrame(found, columns=["lang", "score", "ambiguous"])

    return identify(text)
