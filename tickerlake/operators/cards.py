"""News cards of crawled listing pages, and what is done with them.

The HTML is parsed in one Arrow-batched Python pass per partition (no
shuffle); each page yields an array of its cards, so per-page audits need
neither a join nor a shuffle.  Everything after the parse is JVM-side.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.functions.parsing import absolute_link, url_origin
from tickerlake.operators import html_cards
from tickerlake.operators.sequence import previous_in_group

# Workers receive the parser by value and need not import this package.
cloudpickle.register_pickle_by_value(html_cards)

CARD_ARRAY = T.ArrayType(T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("titulo", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("categoria", T.StringType()),
]))


def page_cards(pages: DataFrame, keep: tuple[str, ...] = (), selectors: dict | None = None) -> DataFrame:
    """Per page: ``page_id``, the ``keep`` columns, ``fetch_failed`` and
    ``cards``, the array of its cards in document order.

    The parse is a per-partition Arrow pass: no shuffle, and the page
    columns ride along so later steps need no join back to the pages.
    ``selectors`` overrides the default card, category and title classes.
    """
    src = pages.select("page_id", *keep, F.col("html").isNull().alias("fetch_failed"), "html")
    out = T.StructType(
        [f for f in src.schema.fields if f.name != "html"] + [T.StructField("cards", CARD_ARRAY)]
    )
    return src.mapInArrow(partial(html_cards.cards_batches, selectors=selectors), out)


def is_complete(card) -> F.Column:
    """A card worth keeping: non-empty title, a link tag, a category tag.

    An empty href or an empty category text passes: the tags exist.
    """
    return (
        card["titulo"].isNotNull() & (card["titulo"] != F.lit(""))
        & card["link"].isNotNull() & card["categoria"].isNotNull()
    )


def extract_cards(pages: DataFrame, selectors: dict | None = None) -> DataFrame:
    """One row per card: page_id, position, titulo, link, categoria."""
    pc = page_cards(pages.where(F.col("html").isNotNull()), selectors=selectors)
    return pc.select("page_id", F.explode("cards").alias("c")).select("page_id", "c.*")


def complete_cards(cards: DataFrame) -> DataFrame:
    """Keep cards with a non-empty title, a link tag and a category tag."""
    return cards.where(is_complete(F.struct("titulo", "link", "categoria")))


def recover_cards(pages: DataFrame, selectors: dict | None = None) -> DataFrame:
    """Cards of pages on which the known card classes find nothing.

    They are found by structure, see ``html_cards.recover_cards``.  A card's
    category is its first piece of text outside the heading that is a category of
    complete cards on any page; NULL if there is none.
    """
    fetched = pages.where(F.col("html").isNotNull())
    known = complete_cards(extract_cards(fetched, selectors)).where("categoria != ''").select(F.col("categoria").alias("piece")).distinct()
    found = fetched.select("page_id", "html").mapInArrow(
        partial(html_cards.recovered_batches, selectors=selectors),
        "page_id bigint, cards array<struct<position:int,titulo:string,link:string,pieces:array<string>>>",
    ).select("page_id", F.explode("cards").alias("c")).select("page_id", "c.*")
    named = found.select("page_id", "position", F.posexplode("pieces").alias("k", "piece")).join(known, "piece")
    first = named.groupBy("page_id", "position").agg(F.min_by("piece", "k").alias("categoria"))
    return found.drop("pieces").join(first, ["page_id", "position"], "left").select("page_id", "position", "titulo", "link", "categoria")


def page_card_counts(pages: DataFrame) -> DataFrame:
    """Per crawled page (with url and crawl time): card counts by outcome."""
    pc = page_cards(pages, keep=("url", "fetched_at"))
    cards = F.col("cards")

    def n(pred):
        return F.size(F.filter(cards, pred)).cast("bigint")

    return pc.select(
        "page_id", "url", "fetched_at", "fetch_failed",
        F.size(cards).cast("bigint").alias("found"),
        n(lambda c: is_complete(c)).alias("kept"),
        n(lambda c: c["titulo"].isNull() | (c["titulo"] == F.lit(""))).alias("missing_title"),
        n(lambda c: c["link"].isNull()).alias("missing_link"),
        n(lambda c: c["categoria"].isNull()).alias("missing_category"),
    )


def card_audit(counts: DataFrame) -> DataFrame:
    """Per crawled page: cards found, kept, skipped and what was missing.

    ``no_cards`` flags a page without any card, the sign of a changed layout.
    """
    return counts.select(
        "page_id", "url", "found", "kept", (F.col("found") - F.col("kept")).alias("skipped"),
        "missing_title", "missing_link", "missing_category",
        (F.col("found") == 0).alias("no_cards"), "fetch_failed",
    )


def absolute_links(kept_abs: DataFrame) -> DataFrame:
    """Distinct (origin, raw link) pairs of kept cards with the absolute link."""
    return kept_abs.select(url_origin("url").alias("origin"), "raw", "link").distinct()


def kept_cards_absolute(pages: DataFrame) -> DataFrame:
    """Kept cards with absolute links, next to their page's url and crawl time."""
    pc = page_cards(pages.where(F.col("html").isNotNull()), keep=("url", "fetched_at"))
    kept = pc.select(
        "page_id", "url", "fetched_at", F.explode(F.filter("cards", is_complete)).alias("c")
    ).select("page_id", "url", "fetched_at", "c.*")
    return kept.select(
        "page_id", "position", "url", "fetched_at", "titulo", "categoria",
        F.col("link").alias("raw"),
        absolute_link("link", url_origin("url")).alias("link"),
    )


def document_ids(page_id, position, collected_at) -> F.Column:
    """24 lower-case hex digits, distinct per card and per collection time."""
    key = F.concat_ws("|", page_id.cast("string"), position.cast("string"),
                      F.date_format(collected_at, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))
    return F.substring(F.sha2(key, 256), 1, 24)


def to_news_documents(kept: DataFrame, collected_at: dt.datetime, source: str) -> DataFrame:
    """Collection documents from kept cards with absolute links."""
    c = F.lit(collected_at).cast("timestamp")
    return kept.select(
        "page_id", "position",
        document_ids(F.col("page_id"), F.col("position"), c).alias("_id"),
        "titulo", "link", "categoria", F.lit(source).alias("fonte"), c.alias("data_coleta"),
    )


def layout_change_alerts(counts: DataFrame) -> DataFrame:
    """Crawls with no cards whose previous crawl of the same url had some.

    Each crawl is linked to its predecessor (by crawl time, then page id)
    with a skew-safe shift, so a url crawled far more often than others is
    still spread over many tasks.
    """
    crawls = counts.where(~F.col("fetch_failed")).select("page_id", "url", "fetched_at", "found")
    prev = previous_in_group(crawls, "url", ["fetched_at", "page_id"], ["page_id", "found"])
    return prev.where((F.col("found") == 0) & (F.col("prev_found") > 0)).select(
        "page_id", "url", "fetched_at",
        F.col("prev_page_id").alias("previous_page_id"), F.col("prev_found").alias("previous_found"),
    )


def new_cards_per_crawl(pages: DataFrame) -> DataFrame:
    """Kept cards whose absolute link was not on the url's previous crawl.

    Pages are parsed once; each crawl carries the set of its kept links,
    and a skew-safe shift hands every crawl the set of its predecessor (by
    crawl time, then page id).  A card is new when its link is not in that
    set, so no join and no pairing of cards within a url is needed.
    """
    pc = page_cards(pages.where(F.col("html").isNotNull()), keep=("url", "fetched_at"))
    origin = url_origin("url")
    kept = F.transform(
        F.filter("cards", is_complete),
        lambda c: c.withField("link", absolute_link(c["link"], origin)),
    )
    crawls = pc.select("page_id", "url", "fetched_at", kept.alias("kept")).select(
        "*", F.array_distinct(F.transform("kept", lambda c: c["link"])).alias("links")
    )
    linked = previous_in_group(crawls, "url", ["fetched_at", "page_id"], ["links"])
    fresh = F.filter(
        "kept",
        lambda c: F.col("prev_links").isNull() | ~F.array_contains(F.col("prev_links"), c["link"]),
    )
    return linked.select("page_id", F.explode(fresh).alias("c")).select(
        "page_id", "c.position", "c.link", "c.titulo", "c.categoria"
    )
