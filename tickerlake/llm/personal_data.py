"""Personal data, and the words that give it away.

Patterns find e-mail and IP addresses, payment cards and phone numbers.  Taking
those out is not enough when a word of the text occurs with hardly anybody else, so
corpus co-occurrence measures disclosure: how many bits about an entity stay
open for a reader who knows the term.  None are for a term never met without the
entity, and the fewer texts show it, the more are assumed to.  Terms that leave almost
nothing open are removed wherever they stand, those that leave a little are generalised.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.session import checkpoint_dir

#: In the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does, which the lookbehind states
# so that a very long run is read once.
ADDRESS = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TERM = re.compile(r"[^\W\d_]{2,}")
#: A table up to this size is sent to every task; a larger one is joined by shuffle.
BROADCAST_BYTES = 64 << 20
#: Bits that a term must tell about an entity at least.  In a few texts every
#: word is rare, and goes with an entity by chance.
LEAST_BITS = 4
SPANS = "array<struct<kind:string,start:int,end:int>>"


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def find_personal_data(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of every span, in order."""
    found, free = [], 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < m.start():
            found.append((start, 0, free := m.end()))
    found += [(m.start(), 1, m.end()) for m in ADDRESS.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for kind, pattern, least, most in ((2, CARD, 12, 19), (3, PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = "".join(filter(str.isdigit, m[0]))
            if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def find_terms(text: str, kinds: dict[str, str]) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each word in ``kinds`` outside personal data."""
    taken = bytearray(len(text))
    for start, _, end in find_personal_data(text):
        taken[start:end] = b"\1" * (end - start)
    words = ((kinds.get(m[0].lower()), *m.span()) for m in TERM.finditer(text))
    return [(kind, a, b) for kind, a, b in words if kind and not any(taken[a:b])]


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", remove_below: float = 0.5, generalise_below: float = 1.5) -> DataFrame:
    """``id``, ``digest`` of the text, and ``spans`` of every row.

    A span has ``kind``, ``start`` and ``end`` (code points, end exclusive).
    Besides the four kinds of personal data, ``remove`` and ``generalise`` mark
    terms that disclose an entity, in all texts that hold them.  Terms and
    entities meet when they are in one text, however far apart.  The thresholds are
    bits that a term leaves open: minus the logarithm of the chance that a text with the
    term holds the entity, by its lower confidence bound.  The size of the corpus does
    not move it, so ordinary words stay.  NULL texts are empty.  Repeated rows keep their rows, rows
    with a NULL id are scanned too, and other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = dict(rows.dtypes)["id"]

    shape = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, entities = [], []
            for value in batch["text"]:
                text = value.as_py()
                found = find_personal_data(text)
                spans.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in found])
                entities.append(sorted({f"{KINDS[k]}:{text[a:b].lower()}" for a, k, b in found}))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["digest"], pa.array(spans, shape), pa.array(entities, pa.list_(pa.string()))], ["id", "digest", "base", "entities"])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            added = []
            for text, terms in zip(batch["text"], batch["terms"], strict=True):
                found = find_terms(text.as_py(), {t["term"]: t["kind"] for t in terms.as_py()})
                added.append([{"kind": k, "start": a, "end": b} for k, a, b in sorted(found)])
            yield pa.RecordBatch.from_arrays([batch["id"], batch["digest"], pa.array(added, shape)], ["id2", "digest2", "added"])

    keyed = rows.select("id", F.xxhash64("text").alias("digest"), "text")
    scanned = keyed.mapInArrow(run, f"id {kind}, digest long, base {SPANS}, entities array<string>").checkpoint()
    held = scanned.select("digest", F.explode("entities").alias("entity")).distinct()
    # Entities met in the same texts have the same figures; a list of addresses is one group.
    sets = held.groupBy("entity").agg(F.count("*").alias("n_entity"), F.bit_xor("digest").alias("a"), F.bit_xor(F.xxhash64("digest")).alias("b"))
    groups = held.join(sets, "entity").select("digest", "n_entity", F.struct("n_entity", "a", "b").alias("group")).distinct()
    # Everything is counted in different texts.  Each of n copies counts as 1/n,
    # which needs no shuffle of the words to tell them apart.
    texts = scanned.groupBy("digest").agg(F.count("*").alias("copies")).checkpoint()
    copied = _small(texts.where("copies > 1"), F.lit(16))
    terms = F.explode(F.filter(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+")), lambda t: F.length(t) >= 2)).alias("term")
    words = keyed.join(copied, "digest", "left").select("copies", terms)
    # Counted before the join, so that a very common word is shuffled once for each task.
    spread = words.groupBy("term").agg(F.round(F.sum(1 / F.coalesce("copies", F.lit(1)))).alias("n_term"))
    total = F.lit(float(max(texts.count(), 2)))
    near = keyed.join(_small(held.select("digest").distinct(), F.lit(8)), "digest").select("digest", terms).distinct()
    # Terms too common for the threshold even if they met the entity in all its texts are not paired with it.
    rare = F.col("n_term") * 2**-generalise_below <= F.col("n_entity")
    together = near.join(spread, "term").join(groups, "digest").where(rare).groupBy("group", "n_entity", "term", "n_term").agg(F.count("*").alias("n_both"))
    chance = _lower_bound(F.least("n_both", "n_term"), F.col("n_term"))
    disclosed = (
        together.withColumn("open", -F.log2(chance))
        .where((F.col("open") <= generalise_below) & (F.log2(total / F.col("n_entity")) - F.col("open") >= LEAST_BITS))
        .groupBy("term").agg(F.max(F.when(F.col("open") <= remove_below, "remove").otherwise("generalise")).alias("kind"))
        .checkpoint()
    )
    hits = keyed.select("digest", terms).join(_small(disclosed, F.octet_length("term") + 16), "term").groupBy("digest").agg(F.collect_set(F.struct("term", "kind")).alias("terms")).checkpoint()
    marked = keyed.join(_small(hits, F.aggregate("terms", F.lit(16), lambda n, t: n + F.octet_length(t["term"]) + 32)), "digest").select("id", "digest", "text", "terms")
    added = marked.mapInArrow(mark, f"id2 {kind}, digest2 long, added {SPANS}").dropDuplicates(["id2", "digest2"])
    joined = scanned.join(added, F.col("id").eqNullSafe(F.col("id2")) & (F.col("digest") == F.col("digest2")), "left")
    return joined.select("id", "digest", F.concat("base", F.coalesce("added", F.array().cast(SPANS))).alias("spans"))


def _lower_bound(hits: Column, tries: Column) -> Column:
    """Wilson's lower bound, one standard error down, of a chance seen as ``hits`` of ``tries``."""
    p = hits / tries
    return (p + 0.5 / tries - F.sqrt(p * (1 - p) / tries + 0.25 / (tries * tries))) / (1 + 1 / tries)


def _small(table: DataFrame, size: Column) -> DataFrame:
    """``table``, sent to every task unless its rows, of ``size`` bytes each, are too many."""
    return F.broadcast(table) if (table.agg(F.sum(size)).first()[0] or 0) <= BROADCAST_BYTES else table


def redact(text: str, spans: list[dict]) -> str:
    """The text without its spans: a tag for each kind, nothing for ``remove``."""
    out, done = [], 0
    for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if s["end"] <= done:
            continue
        tag = {"remove": "", "generalise": "<TERM>"}.get(s["kind"], f"<{s['kind'].upper()}>")
        out += [text[done : max(done, s["start"])], tag if s["start"] >= done else ""]
        done = s["end"]
    return "".join([*out, text[done:]])


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with personal data and disclosing terms taken out of the text.

    Every row and column stays; a NULL text stays NULL.
    """
    spans = scan(docs, id_col, text_col, **options).where(F.size("spans") > 0).dropDuplicates(["id", "digest"])
    spans = spans.select(F.struct("id", "digest").alias("__key"), F.col("spans").alias("__spans"))

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([redact(t, s) for t, s in zip(texts, spans, strict=True)], dtype=object)

    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("digest"))
    joined = docs.withColumn("__key", key).join(spans, "__key", "left")
    hit = F.col("__spans").isNotNull() & F.col(text_col).isNotNull()
    # The function sees texts with spans only; the rest stay on the JVM.
    parts = joined.where(hit).withColumn(text_col, cleaned(F.col(text_col), F.col("__spans"))).unionByName(joined.where(~hit))
    return parts.select(*[F.col(f"`{c}`") for c in docs.columns])
