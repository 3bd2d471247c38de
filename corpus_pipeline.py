"""From raw documents to token ids, stage by stage.

Each stage takes the documents that the one before it kept.  ``run`` writes
every stage's result as Parquet to the shared checkpoint folder and reads it
again, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.bpe import encode
from tickerlake.llm.decontamination import remove_leaks
from tickerlake.llm.language_id import UNDETERMINED, fit_languages, language_column
from tickerlake.llm.near_duplicates import near_duplicates
from tickerlake.llm.personal_data import sanitise
from tickerlake.session import run_folder


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language; fill in a missing ``lang``.

    The classifiers learn from the documents that have a language.  Without
    any such document nothing can be told apart, and all stay.  Texts that are NULL
    or have no letter are in no language; repeated rows keep their rows.
    """
    model = fit_languages(docs)
    if not model.names:
        return docs
    found = docs.withColumn("__found", language_column(spark, model, F.col("text"))["lang"]).where(F.col("__found") != UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "__found")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate component, that of the smallest id.

    Different texts that share an id, or have none, are documents of their own;
    repeated rows are one.  All texts without words, NULL ones included, are alike.
    """
    keyed = docs.withColumn("__key", F.struct("doc_id", F.xxhash64("text").alias("version")))
    first = near_duplicates(keyed, "__key", shingle_words=3, max_bits=2).where("__key = component_id").select("__key").distinct()
    return keyed.join(first, "__key", "left_semi").dropDuplicates(["__key"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table.

    Rows without text hold none; repeated rows stay or go together.
    """
    return remove_leaks(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and disclosing terms in every text.

    Every row stays, and ``n_chars`` follows the new text; both are NULL for a NULL text.
    """
    cleaned = sanitise(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text: ``doc_id`` and ``ids``, none for an empty or NULL text."""
    return encode(docs)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data removal", remove_personal_data),
    ("tokenisation", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
