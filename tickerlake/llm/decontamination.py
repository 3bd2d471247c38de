"""Benchmark items in training documents, also with other numbers and names.

Numbers, units and names become typed placeholders, so an item and its
re-parameterised copy have the same template.  Five-word windows of the
templates meet in a hash join.  A document holds an item when it has at least
four fifths of the item's windows and its slots are filled consistently at one place:
each value of the item is replaced by one value throughout, as in a real variant
of the question and unlike a chance likeness.  All steps are DataFrame expressions:
each text is split once, each word typed and hashed once, and windows are built
from these hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.session import checkpoint_dir

#: Units that can follow a number; written in full or as symbols.
UNITS = (
    "mm cm m km mg g kg t ml cl l s min h hour hours minute minutes second seconds day days week weeks month months year years "
    "meter meters metre metres kilometer kilometers kilometre kilometres mile miles feet foot inch inches yard yards "
    "gram grams kilogram kilograms pound pounds ounce ounces liter liters litre litres gallon gallons "
    "dollar dollars cent cents euro euros usd eur percent degree degrees"
).split()
#: Cut from both ends of a word.
MARKS = ".,;:!?…\"'`()[]{}<>«»“”„‘’*_–—+-=$€£%#"
#: A word after one that ends so can have its capital from the sentence.
SENTENCE_ENDS = list(".!?:…\"')”»")
#: Stand for a number, a unit and a name among the hashes of words.
NUMBER, UNIT, NAME = 1, 2, 3
#: Capitalised words are names inside a sentence (way 0), or anywhere (way 1).
#: Texts are compared both ways: names also open sentences, but so do other words, and a
#: copy in capitals or with another first letter has those as plain words.
WAYS = (0, 1)
#: Items of fewer words say too little to be found inside other text: they
#: only match documents that are as short.
SHORT = 3
#: Up to this number, windows of items and likely pairs are sent to every task;
#: more are joined by shuffle.
BROADCAST_ROWS = 1_000_000


def typed_words(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, the ``words`` of ``text``, and ``h0`` and ``h1``, their hashes or placeholders for each way.

    In a list of numbers, or of more than two names, only the first ones are
    placeholders; else one list would look like any other.
    """

    def number(word: Column) -> Column:
        return (word < ":") & word.rlike(r"^\d[\d.,:/-]*$")

    def capitalised(word: Column) -> Column:
        return (word != F.lower(word)) & word.rlike(r"^\p{Lu}\p{Ll}+$")

    def before(column: str, i: Column, steps: int = 1) -> Column:
        return F.coalesce(F.get(column, i - steps), F.lit(""))

    def typed(word: Column, i: Column) -> Column:
        return (
            F.when(number(word), F.when(number(before("words", i)), F.xxhash64(word)).otherwise(NUMBER))
            .when(F.lower(word).isin(UNITS) & number(before("words", i)), UNIT)
            .when(capitalised(word) & ~(capitalised(before("words", i)) & capitalised(before("words", i, 2))), NAME)
            .otherwise(F.xxhash64(F.lower(word)))
        )

    def inside(hashed: Column, i: Column) -> Column:
        opens = F.right(before("raw", i), F.lit(1)).isin(["", *SENTENCE_ENDS])
        return F.when((hashed == NAME) & opens, F.xxhash64(F.lower(F.get("words", i)))).otherwise(hashed)

    # Each step uses the last one's column several times, so they stay apart.
    split = rows.select(*keys, F.split(F.btrim("text", F.lit(" \t\n\v\f\r")), r"\s+").alias("raw"))
    words = split.select(*keys, "raw", F.transform("raw", lambda w: F.btrim(w, F.lit(MARKS))).alias("words"))
    return words.select(*keys, "raw", "words", F.transform("words", typed).alias("h1")).select(*keys, "words", F.transform("h1", inside).alias("h0"), "h1")


def windows(hashes: str, size: int) -> Column:
    """Hash of every window of ``size`` words; none where there are fewer, and
    of a short ``size`` only where there are no more."""
    fits = F.size(hashes) == size if size < SHORT else F.size(hashes) >= size
    starts = F.when(fits, F.sequence(F.lit(0), F.size(hashes) - size)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda k: F.xxhash64(*[F.get(hashes, k + j) for j in range(size)]))


def _marked(window: Column, ways: int) -> Column:
    """A window's hash with the ways that give it, as a set of bits, in place of its last two."""
    return window.bitwiseAND(F.lit(-4)).bitwiseOR(F.lit(ways))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
    window: int = 5, least_share: float = 0.8,
) -> DataFrame:
    """``id_col``, ``item_col`` and ``share`` of every item that a document holds.

    ``share`` is the part of the item's distinct windows met in the document;
    ``changed`` counts its slot values that the document replaces by others.  It is
    0 for items that are mostly placeholders, as only their values tell them apart.
    Items with fewer words than a window are found by a window as long as they are;
    those of one or two words only as whole documents.  Items or documents without
    words, NULL ones included, match nothing.  Repeated rows give one result, and
    rows with a NULL id are checked like others.  Other columns are ignored.
    """
    found = _leaks(_keyed(docs, id_col, text_col), benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")), window, least_share)
    best = found.groupBy("key.id", "item").agg(F.max("share").alias("share"), F.min("changed").alias("changed"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "share", "changed")


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Texts with a ``key`` that tells apart rows with equal or missing ids."""
    return docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version")).alias("key"), F.col(text_col).alias("text"))


def _leaks(docs: DataFrame, benchmark: DataFrame, window: int, least_share: float) -> DataFrame:
    checkpoint_dir(docs.sparkSession)
    bench = benchmark.where("item is not null and text is not null")
    typed = typed_words(bench, ["item"]).where("words != array('')").withColumn("size", F.least(F.size("words"), F.lit(window))).checkpoint()
    sizes = sorted(r[0] for r in typed.select("size").distinct().collect())

    ways = []
    for way in WAYS:
        slots = F.size(F.filter(f"h{way}", lambda h: h.between(NUMBER, NAME)))
        hashed = F.coalesce(*[F.when(F.col("size") == n, windows(f"h{way}", n)) for n in sizes or [window]])
        ways.append(typed.select("item", F.lit(way).alias("way"), (2 * slots > F.size("words")).alias("bare"), F.array_distinct(F.transform(hashed, lambda w: w.bitwiseAND(F.lit(-4)))).alias("w")))
    items = ways[0].union(ways[1]).select("item", "way", "bare", F.size("w").alias("n_item"), F.explode("w").alias("w")).distinct().checkpoint()
    marked = items.select("item", "way", "bare", "n_item", F.explode(F.array(*[_marked(F.col("w"), ways) for ways in (1, 2, 3)])).alias("w"))
    marked = marked.where("shiftright(w & 3, way) & 1 = 1")
    if items.count() <= BROADCAST_ROWS:
        marked = F.broadcast(marked)

    # Most windows are equal both ways and go once.
    hashed = typed_words(docs.where("text is not null"), ["key"]).select("key", *[windows(f"h{way}", n).alias(f"w{way}_{n}") for n in sizes for way in WAYS])
    each = [F.zip_with(f"w0_{n}", f"w1_{n}", lambda a, b: F.when(a == b, _marked(a, 3)).otherwise(_marked(a, 1))) for n in sizes]
    other = [F.filter(F.zip_with(f"w0_{n}", f"w1_{n}", lambda a, b: F.when(a != b, _marked(b, 2))), lambda w: w.isNotNull()) for n in sizes]
    met = hashed.select("key", F.explode(F.concat(F.array().cast("array<bigint>"), *each, *other)).alias("w")).join(marked, "w")
    held = met.groupBy("key", "item", "way", "bare", "n_item").agg(F.countDistinct(F.col("w").bitwiseAND(F.lit(-4))).alias("n"))
    likely = held.select("key", "item", "way", "bare", (F.col("n") / F.col("n_item")).alias("share")).where(F.col("share") >= least_share).checkpoint()

    # What fills the slots, for likely pairs only.
    pairs = likely.select("key", "item", "way").join(typed.select("item", "size"), "item").distinct()
    if likely.count() <= BROADCAST_ROWS:
        pairs = F.broadcast(pairs)
    theirs = _slots_of(docs.join(pairs, "key"), ["key", "item", "way", "size"], sizes).withColumnsRenamed({"slots": "theirs", "at": "p"})
    asked = bench.join(likely.select("item", "way").distinct(), "item").join(typed.select("item", "size"), "item")
    ours = _slots_of(asked, ["item", "way", "size"], sizes).withColumnsRenamed({"slots": "ours", "at": "q"})
    filled = _places(theirs.join(ours, ["item", "way", "size", "w"]).drop("w", "size").checkpoint())
    slots = filled.select("key", "item", "way", "place", F.explode(F.arrays_zip("ours", "theirs")).alias("s")).groupBy("key", "item", "way", "place", "s.ours", "s.theirs").count()
    # An edited word shifts a window, so the usual filling decides.
    usual = slots.groupBy("key", "item", "way", "place", "ours").agg(F.max(F.struct("count", "theirs")).alias("m"), F.sum("count").alias("all"))
    places = usual.groupBy("key", "item", "way", "place").agg(
        F.min(F.col("m.count") / F.col("all")).alias("consistent"), F.sum((F.col("m.theirs") != F.col("ours")).cast("int")).alias("changed")
    )
    checked = places.groupBy("key", "item", "way").agg(F.max("consistent").alias("consistent"), F.min(F.when(F.col("consistent") >= least_share, F.col("changed"))).alias("changed"))
    found = likely.join(checked, ["key", "item", "way"], "left").withColumn("changed", F.coalesce("changed", F.lit(0)))
    return found.where((F.coalesce("consistent", F.lit(1.0)) >= least_share) & (~F.col("bare") | (F.col("changed") == 0))).select("key", "item", "share", "changed")


def _places(met: DataFrame) -> DataFrame:
    """What fills the item's windows at each place of the document that may hold it.

    ``met`` pairs each window of an item (at word ``q``) with all its copies in
    the document (at word ``p``).  Every distance between the two is a
    ``place``, where each window takes its nearest copy; parallel phrases and
    further copies of the item then don't mix.  In one more place, NULL, windows
    take a copy with the item's own values wherever it stands.
    """
    pair = ["key", "item", "way"]
    asked = met.select(*pair, (F.col("p") - F.col("q")).alias("place")).distinct().join(met.select(*pair, "q", "ours").distinct(), pair)
    none = F.lit(None)
    copies = met.select(*pair, "q", F.col("p").alias("at"), F.struct("p", "theirs").alias("copy"), none.cast("int").alias("place"), none.cast("array<string>").alias("ours"))
    lined = copies.unionByName(asked.withColumn("at", F.col("place") + F.col("q")), allowMissingColumns=True)
    # Two sorts: a frame that ends with the partition would be read anew for each row.
    order = Window.partitionBy(*pair, "q")
    for name, by in (("before", F.asc("at")), ("after", F.desc("at"))):
        lined = lined.withColumn(name, F.last("copy", ignorenulls=True).over(order.orderBy(by).rangeBetween(Window.unboundedPreceding, 0)))
    earlier = F.col("after").isNull() | (F.col("at") - F.col("before.p") <= F.col("after.p") - F.col("at"))
    near = lined.where("place is not null").select(*pair, "place", "ours", F.when(earlier, F.col("before.theirs")).otherwise(F.col("after.theirs")).alias("theirs"))
    own = met.groupBy(*pair, "q", "ours").agg(F.max_by("theirs", F.col("theirs") == F.col("ours")).alias("theirs"))
    return near.unionByName(own.select(*pair, none.cast("int").alias("place"), "ours", "theirs"))


def _slots_of(rows: DataFrame, keys: list[str], sizes: list[int]) -> DataFrame:
    """Every window with slots: ``keys``, its first word ``at``, hash ``w``, and the words in its ``slots``."""
    way = typed_words(rows, keys).select(*keys, "words", F.when(F.col("way") == 0, F.col("h0")).otherwise(F.col("h1")).alias("h"))
    hashed = F.coalesce(*[F.when(F.col("size") == n, windows("h", n)) for n in sizes]) if sizes else F.array().cast("array<bigint>")
    # A filter on the words would move below the join and type the words of all documents.
    parts = way.select(*keys, "words", "h", F.posexplode(hashed).alias("at", "w"))
    filled = F.filter(F.arrays_zip(F.slice("h", F.col("at") + 1, F.col("size")).alias("h"), F.slice("words", F.col("at") + 1, F.col("size")).alias("o")), lambda x: x["h"].between(NUMBER, NAME))
    return parts.select(*keys, "at", "w", F.transform(filled, lambda x: F.lower(x["o"])).alias("slots")).where(F.size("slots") > 0)


def remove_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", window: int = 5, least_share: float = 0.8) -> DataFrame:
    """``docs`` without those that hold a benchmark item; all columns stay.

    Of several texts under one id, or without one, only those that hold an item go.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    found = _leaks(_keyed(docs, id_col, text_col), items, window, least_share).select("key.*").distinct().toDF("__id", "__version")
    same = docs[id_col].eqNullSafe(F.col("__id")) & (F.xxhash64(docs[text_col]) == F.col("__version"))
    return docs.join(found, same, "left_anti")
