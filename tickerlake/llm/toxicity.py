"""Toxic passages as maximum-scoring segments of token log-odds.

A token's score is the log-odds of meeting it in toxic rather than other
documents, with a Dirichlet prior centred on the whole labelled corpus, so rare
tokens stay near zero.  One linear scan finds every maximal segment whose sum
cannot be raised by growing or shrinking it.  The best segment of a harmless
text follows an extreme-value distribution that moves with the logarithm of its
length; that turns segment sums into chances, comparable between short and long
texts, and the strongest evidence into the document's score.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
#: Letters of the stem that stands in for words never seen in training.
STEM = 4


@dataclass
class ToxicityModel:
    """Token scores, the extreme-value fit and the final calibration."""

    words: dict[str, float] = field(repr=False)
    stems: dict[str, float] = field(repr=False)
    drift: float
    location: float = 0.0
    scale: float = 1.0
    slope: float = 1.0
    offset: float = 0.0


def maximal_segments(scores: list[tuple[int, int, float]]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a sequence, in linear time.

    Items and results are (first position, last position, score).  Candidates
    stay on a stack with the running totals before and after them; a new one is
    merged into the nearest earlier candidate that starts lower, unless that
    one already ends as high.
    """
    stack: list[tuple[int, int, float, float]] = []
    total = 0.0
    for first, last, score in scores:
        low, total = total, total + score
        if score <= 0:
            continue
        high = total
        while stack:
            k = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][2] < low), None)
            if k is None or stack[k][3] >= high:
                break
            first, low = stack[k][0], stack[k][2]
            del stack[k:]
        stack.append((first, last, low, high))
    return [(a, b, high - low) for a, b, low, high in stack]


def score_segments(model: ToxicityModel, text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
    """Number of words, and the maximal toxic segments in word positions."""
    words = WORD.findall((text or "").lower())
    seen, stems = model.words.get, model.stems.get
    hits = [(k, s) for k, w in enumerate(words) if (s := seen(w) or stems(w[:STEM])) is not None]
    items, after = [], 0
    for k, s in hits:
        items += [(after, k - 1, -model.drift * (k - after)), (k, k, s)]
        after = k + 1
    return len(words), maximal_segments(items)


def surprise(model: ToxicityModel, words: int, score: float) -> float:
    """How far a segment sum lies above the best one expected by chance."""
    return (score - model.location) / model.scale - np.log(max(words, 1))


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", max_rows: int = 20_000) -> ToxicityModel:
    """Fit on labelled rows, at most about ``max_rows`` of them.

    When there are more, a share chosen by the hash of the text is used.  Rows
    without text or label are left out.  Without rows of both labels the model
    finds nothing and scores every text as harmless.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).dropna()
    share = min(1.0, max_rows / max(rows.count(), 1))
    rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < int(share * (1 << 40)))
    # A word counts once for each word before it: copies of one toxic text then
    # don't make its harmless words look toxic.
    tokens = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}_]+"), F.lit(0))
    pairs = rows.select("label", F.explode(F.arrays_zip(tokens.alias("word"), F.array_prepend(tokens, F.lit("")).alias("before"))).alias("t"))
    words = pairs.select("label", "t.word", "t.before").dropna().distinct()
    counts = words.groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
    totals = counts.agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")).first()
    if not totals.n or not totals.toxic or totals.toxic == totals.n:
        return ToxicityModel({}, {}, 1.0, offset=-5.0)

    def scores(table: DataFrame, key: str) -> dict[str, float]:
        """Tokens that clearly speak for toxicity.  The prior is worth ten
        tokens of each class, spread as in the whole labelled corpus."""
        prior, harmless = 10.0 * F.col("n") / totals.n, F.col("n") - F.col("toxic")
        yes = (F.col("toxic") + prior) / (totals.toxic + 10.0)
        no = (harmless + prior) / (totals.n - totals.toxic + 10.0)
        table = table.select(key, F.log(yes / no).alias("odds"), F.sqrt(1 / (F.col("toxic") + prior) + 1 / (harmless + F.lit(0.5))).alias("error"), "toxic")
        strong = table.where("toxic >= 5 and odds > 1 and odds / error > 1.5").orderBy(F.desc("toxic"), key).limit(50_000)
        return {r[0]: min(r["odds"], 8.0) for r in strong.collect()}

    stems = counts.where(F.length("word") > STEM).groupBy(F.substring("word", 1, STEM).alias("stem")).agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    # Every other word speaks slightly against toxicity.
    model = ToxicityModel(scores(counts, "word"), scores(stems, "stem"), drift=0.05)
    spark = rows.sparkSession
    best = rows.select("label", _best(spark, model, F.col("text")).alias("b")).select("label", "b.*").toPandas()
    return calibrate(model, best["label"].to_numpy(float), best["words"].to_numpy(float), best["score"].to_numpy(float))


def _best(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("words int, score double")
    def best(texts: pd.Series) -> pd.DataFrame:
        found = [score_segments(shared.value, t) for t in texts]
        return pd.DataFrame({"words": [n for n, _ in found], "score": [max((s for *_, s in parts), default=0.0) for _, parts in found]})

    return best(text)


def calibrate(model: ToxicityModel, label: np.ndarray, words: np.ndarray, score: np.ndarray) -> ToxicityModel:
    """Fit the extreme-value distribution on harmless texts by its moments, then
    a logistic curve from surprise to the chance of the toxic label."""
    calm = score[label == 0] - np.log(np.maximum(words[label == 0], 1))
    model.scale = max(float(np.std(score[label == 0])) * np.sqrt(6) / np.pi, 1.0)
    model.location = float(np.mean(calm)) - 0.5772 * model.scale
    x = np.array([surprise(model, n, s) for n, s in zip(words, score, strict=True)])
    design, theta = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ theta, -30, 30)))
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2), design.T @ (label - p) - 1e-3 * theta)
        theta += np.clip(step, -2, 2)
    model.slope, model.offset = max(float(theta[0]), 0.0), float(theta[1])
    return model


def toxicity_column(spark: SparkSession, model: ToxicityModel, text: Column, max_chance: float = 0.01) -> Column:
    """Struct of ``score`` (0 to 1) and ``passages`` for each text.

    A passage has ``start`` and ``end`` (characters, end exclusive), its sum of
    log-odds and ``chance``, that of so high a sum in a harmless text of this
    length; those up to ``max_chance`` are listed in order of position.  NULL
    and empty texts have no passages and the score of a text without evidence.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("score double, passages array<struct<start:int,end:int,log_odds:double,chance:double>>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        m, scores, passages = shared.value, [], []
        for text in texts:
            words, parts = score_segments(m, text)
            evidence = surprise(m, words, max((s for *_, s in parts), default=0.0))
            scores.append(float(1 / (1 + np.exp(-np.clip(m.slope * evidence + m.offset, -30, 30)))))
            found = [(a, b, s, float(-np.expm1(-np.exp(-surprise(m, words, s))))) for a, b, s in parts]
            spans = [w.span() for w in WORD.finditer(text.lower())] if found else []
            passages.append([{"start": spans[a][0], "end": spans[b][1], "log_odds": s, "chance": c} for a, b, s, c in found if c <= max_chance])
        return pd.DataFrame({"score": scores, "passages": passages})

    return scan(text)
