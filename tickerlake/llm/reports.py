"""Ready-made jobs over a folder of Parquet tables, one row per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import bpe
from tickerlake.llm.decontamination import find_leaks
from tickerlake.llm.fingerprints import edited_fingerprints, likeness, search
from tickerlake.llm.hamming import hex_digits
from tickerlake.llm.hard_negatives import hard_negatives
from tickerlake.llm.language_id import fit_languages, language_column
from tickerlake.llm.licenses import find_licenses
from tickerlake.llm.line_dedup import drop_lines, keep_bitmaps
from tickerlake.llm.near_duplicates import near_duplicates
from tickerlake.llm.personal_data import KINDS, scan
from tickerlake.llm.repeated_text import remove_repeats
from tickerlake.llm.toxicity import fit_toxicity, toxicity_column
from tickerlake.llm.whitening import whiten
from tickerlake.session import checkpoint_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")


def fold(folds: int) -> Column:
    """Stable fold of a document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is toxic; fold 0 of 5 is held out of training."""
    docs = documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").select("doc_id", "toxic")
    model = fit_toxicity(docs.where(fold(5) != 0).join(labels, "doc_id"))
    found = docs.select("doc_id", (fold(5) == 0).alias("held_out"), toxicity_column(spark, model, F.col("text")).alias("t"))
    return found.select("doc_id", "held_out", "t.score", (F.col("t.score") >= 0.5).cast("int").alias("predicted"), F.size("t.passages").alias("n_passages"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of each document."""
    return near_duplicates(documents(spark, folder), shingle_words=3, max_bits=2)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document and digests of its ids and decoded text."""
    tokens = bpe.decode(bpe.encode(documents(spark, folder)))
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document; fold 1 of 3 is held out of training."""
    docs = documents(spark, folder).select("doc_id", "text", "lang")
    model = fit_languages(docs.where(fold(3) != 1))
    found = docs.select("doc_id", (fold(3) == 1).alias("held_out"), language_column(spark, model, F.col("text")).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score", "l.ambiguous")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and disclosing terms in each document, as code point spans."""
    order = F.create_map(*[F.lit(x) for pair in zip(KINDS, range(len(KINDS)), strict=True) for x in pair])

    def listed(spans: Column) -> Column:
        keyed = F.transform(spans, lambda s: F.struct(s["start"], F.coalesce(order[s["kind"]], F.lit(9)).alias("k"), s["end"].alias("end"), s["kind"].alias("kind")))
        return F.array_join(F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*KINDS))
    return scan(documents(spark, folder)).select(
        F.col("id").alias("doc_id"), *map(of, KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes seen earlier."""
    return remove_repeats(documents(spark, folder), length=100).select(
        "doc_id",
        "n_bytes",
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_fingerprints(spark: SparkSession, folder: str, radius: int = 3) -> DataFrame:
    """Fingerprint of each document beside those of an edited copy and of the
    next document; every hundredth document is also searched for among all, and
    ``n_near`` counts the other documents within ``radius`` bits of it."""
    checkpoint_dir(spark)
    prints = edited_fingerprints(documents(spark, folder)).checkpoint()
    held = prints.groupBy("fp").agg(F.count("*").alias("n"))
    asked = prints.where(F.col("id") % 100 == 0).select("fp").distinct()
    near = search(asked, held.select("fp"), radius).join(held, "fp").groupBy(F.col("query").alias("fp")).agg((F.sum("n") - 1).alias("n_near"))
    return prints.join(near, "fp", "left").select(
        F.col("id").alias("doc_id"),
        "n_chars",
        "edited_sha256",
        hex_digits(F.col("fp")).alias("fingerprint"),
        hex_digits(F.col("edited_fp")).alias("edited_fingerprint"),
        likeness(F.col("fp"), F.col("edited_fp")).alias("near_edited"),
        likeness(F.col("fp"), F.col("next_fp")).alias("near_next"),
        F.when(F.col("id") % 100 == 0, F.col("n_near")).alias("n_near"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, also with other numbers or names."""
    return find_leaks(documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in documents, with their family."""
    return find_licenses(documents(spark, folder))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the eight directions in which all of them vary most.

    ``deviation`` is NULL where it is beyond 64 bits; ``exact_deviation`` never is.
    """
    found = whiten(embeddings(spark, folder), components=8, scale=1024, offset=100_000)
    return found.withColumn("exact_deviation", F.col("deviation")).withColumn("deviation", F.expr("try_cast(deviation as bigint)"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding.

    Every seventh row gets the next label first, so that mining meets wrong labels.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(embeddings(spark, folder).withColumn("label", label), F.col("vec_id") % 100 == 0)


def repeated_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without lines that many documents share."""
    docs = documents(spark, folder)
    return drop_lines(docs, keep_bitmaps(docs)).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
