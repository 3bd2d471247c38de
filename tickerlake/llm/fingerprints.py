"""Document fingerprints: weighted SimHash and search by permuted block tables.

Everything here is a DataFrame expression.  A term is a word with the word after
it; the bits of its hash vote with the term's length, as long terms tell more.
"""

from __future__ import annotations

from itertools import combinations
from math import pi

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.hamming import as_long, distance
from tickerlake.session import checkpoint_dir


def fingerprints(texts: DataFrame, keys: list[str], text_col: str) -> DataFrame:
    """``keys`` and ``fp``, one row for each distinct combination of the keys.

    Rows that share their keys must have equal texts.  A text without words has
    fingerprint zero.  The 64 vote counts travel as 32 numbers, each with the
    count of bit j in its lower and of bit j + 32 in its upper half; they are
    summed before the shuffle.
    """
    words = F.split(F.lower(F.trim(text_col)), r"\s+")
    pairs = texts.select(*keys, F.explode(F.arrays_zip(words.alias("a"), F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))).alias("b"))).alias("t"))
    terms = pairs.select(*keys, F.xxhash64("t.a", "t.b").alias("h"), (F.length("t.a") + F.coalesce(F.length("t.b"), F.lit(0))).cast("long").alias("weight"))
    votes = terms.groupBy(*keys).agg(
        F.sum("weight").alias("all"),
        *[F.sum(F.shiftrightunsigned("h", j).bitwiseAND(F.lit((1 << 32) + 1)) * F.col("weight")).alias(f"v{j}") for j in range(32)],
    )
    bits = [F.when(2 * F.col(f"v{j}").bitwiseAND(F.lit((1 << 32) - 1)) > F.col("all"), as_long(1 << j)).otherwise(0) for j in range(32)]
    bits += [F.when(2 * F.shiftrightunsigned(f"v{j}", 32) > F.col("all"), as_long(1 << j + 32)).otherwise(0) for j in range(32)]
    fp = bits[0]
    for bit in bits[1:]:
        fp = fp.bitwiseOR(bit)
    return votes.select(*keys, fp.cast("long").alias("fp"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine between the texts' term weights, from 0 to 1: unrelated
    texts agree on half of the bits by chance."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * F.lit(pi / 64)))


def block_tables(radius: int, key_blocks: int = 2) -> list[int]:
    """Masks of the tables that find every fingerprint within ``radius`` bits.

    The bits form ``radius + key_blocks`` blocks.  Differing bits spoil at most
    ``radius`` of them, so some choice of ``key_blocks`` blocks agrees.
    """
    count = radius + key_blocks
    edges = [64 * k // count for k in range(count + 1)]
    blocks = [sum(1 << b for b in range(*edges[k : k + 2])) for k in range(count)]
    return [sum(chosen) for chosen in combinations(blocks, key_blocks)]


def search(queries: DataFrame, prints: DataFrame, radius: int = 3) -> DataFrame:
    """``query`` and ``fp`` of all ``prints`` within ``radius`` bits of a query.

    Both inputs have one column ``fp`` without repeats.  A pair is reported by
    the first table on which it agrees, so no pair comes twice.
    """
    masks = block_tables(radius)

    def tabled(table: DataFrame, name: str) -> DataFrame:
        keys = F.array(*[F.col("fp").bitwiseAND(as_long(m)) for m in masks])
        return table.select(F.col("fp").alias(name), F.posexplode(keys).alias("slot", "key"))

    differ = F.col("query").bitwiseXOR(F.col("fp"))
    first = F.coalesce(*[F.when(differ.bitwiseAND(as_long(m)) == 0, k) for k, m in enumerate(masks)])
    q, p = tabled(queries, "query").alias("q"), tabled(prints, "fp").alias("p")
    same = (F.col("q.slot") == F.col("p.slot")) & (F.col("q.key") == F.col("p.key"))
    return q.join(p, same & (F.bit_count(differ) <= radius) & (first == F.col("q.slot"))).select("query", "fp")


def following(ids: DataFrame) -> DataFrame:
    """``id`` and ``next``, the next larger id; the largest is followed by the smallest.

    ``ids`` has one column ``id`` of distinct values.  They are sorted by ranges
    that hold about as many ids each, however the ids are spread; only the
    smallest id of every range meets the others.
    """
    checkpoint_dir(ids.sparkSession)
    # Written down, as the limits of the ranges depend on a sample.
    ranged = ids.select("id").repartitionByRange("id").select("id", F.spark_partition_id().alias("range")).checkpoint()
    heads = ranged.groupBy("range").agg(F.min("id").alias("head"))
    after = heads.select("range", F.lead("head").over(Window.orderBy("head")).alias("after"), F.min("head").over(Window.partitionBy()).alias("first"))
    inner = F.lead("id").over(Window.partitionBy("range").orderBy("id"))
    return ranged.withColumn("inner", inner).join(after, "range").select("id", F.coalesce("inner", "after", "first").alias("next"))


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each text, of an edited copy, and of the next text.

    In the edited copy the last quarter of the characters is replaced by as
    many from the start of the next document by id.  Returns ``id``, ``n_chars``,
    ``edited_sha256``, ``fp``, ``edited_fp`` and ``next_fp``.  NULL texts are
    empty.  There is one row for each id: of repeated ids the largest text
    counts, and rows with a NULL id are left out, as they have no place in the
    order.  A single document is followed by itself.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = rows.where("id is not null").groupBy("id").agg(F.max("text").alias("text"))
    order = following(rows.where("id is not null").select("id").distinct())
    quarter = F.floor(F.length("text") / 4).cast("int")
    asked = texts.select("id", quarter.alias("n")).join(order, "id").select(F.col("id").alias("for"), F.col("next").alias("id"), "n")
    ends = texts.join(asked, "id").select(F.col("for").alias("id"), F.substring("text", F.lit(1), F.col("n")).alias("end"))
    kept = F.substring("text", F.lit(1), F.length("text") - quarter)
    edited = texts.join(ends, "id").select("id", "text", F.concat(kept, F.col("end")).alias("edited"))
    both = edited.select("id", F.posexplode(F.array("text", "edited")).alias("version", "text"))
    prints = fingerprints(both, ["id", "version"], "text").groupBy("id").agg(
        F.max(F.when(F.col("version") == 0, F.col("fp"))).alias("fp"), F.max(F.when(F.col("version") == 1, F.col("fp"))).alias("edited_fp")
    )
    facts = edited.select("id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    # Written down, as every fingerprint is used for its own and for the previous text.
    own = facts.join(prints, "id").join(order, "id").checkpoint()
    return own.join(own.select(F.col("id").alias("next"), F.col("fp").alias("next_fp")), "next").drop("next")
