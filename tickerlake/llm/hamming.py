"""Links between 64-bit fingerprints that differ in few bits."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A bucket up to this size is compared inside; each member then costs at most
#: about as much as the neighbour keys that larger buckets use.
SMALL_BUCKET = 48


def as_long(bits: int) -> Column:
    """Literal of 64 unsigned bits in Spark's signed type."""
    return F.lit(bits - (1 << 64) if bits >> 63 else bits).cast("long")


def distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def hex_digits(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def near_links(prints: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``radius`` bits.

    ``prints`` has one column ``fp`` of distinct fingerprints.  Any two of them
    within ``radius`` must agree on all bits of at least one of ``masks``; each
    mask is a hash table keyed by those bits.  Every link returned joins
    fingerprints within the radius, and every pair within it is linked, directly
    or through a common neighbour that is itself within the radius of both.

    Members of a small bucket are compared with each other.  A large bucket
    would give a quadratic number of pairs, so its members meet on shared
    neighbours instead: two fingerprints differ in at most 2q bits exactly when
    some value lies within q bits of both (for an odd radius, after clearing one
    differing bit).  That costs a fixed number of keys for each member, and no
    more than that number of members can meet on one key.
    """
    slots = F.array(*[F.col("fp").bitwiseAND(as_long(m)) for m in masks])
    keyed = prints.select("fp", F.posexplode(slots).alias("slot", "key"))
    sizes = keyed.groupBy("slot", "key").agg(F.count("*").alias("n")).where("n > 1")
    shared = keyed.join(sizes, ["slot", "key"])
    small = shared.where(F.col("n") <= SMALL_BUCKET).groupBy("slot", "key").agg(F.collect_list("fp").alias("members"))
    pairs = small.select(F.explode("members").alias("a"), "members").select(
        "a", F.explode(F.filter("members", lambda b: (b < F.col("a")) & (distance(b, F.col("a")) <= radius))).alias("b")
    )
    crowded = shared.where(F.col("n") > SMALL_BUCKET).select("fp").distinct()
    flips = [sum(1 << b for b in bits) for k in range(radius // 2 + 1) for bits in combinations(range(64), k)]
    kept = [(1 << 64) - 1 - (1 << b) for b in range(64)] if radius % 2 else [(1 << 64) - 1]
    around = (
        crowded.select("fp", F.explode(F.array(*map(as_long, kept))).alias("kept"))
        .select("fp", "kept", F.explode(F.array(*map(as_long, flips))).alias("flip"))
        .select("fp", "kept", F.col("fp").bitwiseXOR(F.col("flip")).bitwiseAND(F.col("kept")).alias("value"))
    )
    met = around.groupBy("kept", "value").agg(F.min("fp").alias("b"), F.collect_set("fp").alias("members")).where(F.size("members") > 1)
    stars = met.select(F.explode("members").alias("a"), "b").where("a != b")
    return pairs.union(stars).distinct()
