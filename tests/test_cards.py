"""News-card extraction: hand-written pages and properties over real pages."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tickerlake.operators import cards as C
from tickerlake.operators.html_cards import extract_cards as extract_one
from tickerlake.plans import card_reports
from tickerlake.schemas import NEWS_PAGES

CARD = (
    '<div class="basis-1/4 px-6 md:px-0">'
    '<div class="line-clamp-1"><div class="small !text-wl-brand-text"> {cat} </div></div>'
    '<div class="md:line-clamp-3"><h2><a {href}> {title} </a></h2></div>'
    "</div>"
)


def card(cat="Mercados", href='href="/a"', title="Bolsa sobe"):
    return CARD.format(cat=cat, href=href, title=title)


def test_plain_card():
    assert extract_one(card()) == [(0, "Bolsa sobe", "/a", "Mercados")]


def test_text_pieces_are_stripped_and_joined():
    assert extract_one(card(title="Alta <b>forte</b> hoje"))[0][1] == "Altafortehoje"


def test_entities_are_decoded():
    page = card(title="A &amp; B &#8212; c", href='href="/x?a=1&amp;b=2"')
    assert extract_one(page)[0][1:3] == ("A & B — c", "/x?a=1&b=2")


def test_missing_parts_give_none():
    no_href = card(href="")
    assert extract_one(no_href)[0][1:3] == (None, None)
    empty_href = card(href='href=""')
    assert extract_one(empty_href)[0][2] == ""
    no_tag = card().replace(' !text-wl-brand-text', '')
    assert extract_one(no_tag)[0][3] is None
    empty_cat = card(cat="")
    assert extract_one(empty_cat)[0][3] == ""


def test_first_category_block_without_tag_wins():
    page = card().replace(
        '<div class="line-clamp-1">', '<div class="line-clamp-1"><span>ao vivo</span></div><div class="line-clamp-1">', 1
    )
    assert extract_one(page)[0][3] is None


def test_card_classes_must_match_in_order():
    assert extract_one(card().replace("basis-1/4 px-6 md:px-0", "px-6 basis-1/4 md:px-0")) == []
    assert extract_one(card().replace("basis-1/4 px-6 md:px-0", "basis-1/4 px-6 md:px-0 extra")) == []
    assert len(extract_one(card().replace("basis-1/4 px-6 md:px-0", "basis-1/4  px-6\tmd:px-0"))) == 1


def test_broken_markup():
    # Script text holding tags, a stray end tag, a void element, a truncated page.
    page = (
        "<html><head><script>var s='<div class=\"basis-1/4 px-6 md:px-0\">';</script></head><body></span><br>"
        + card() + card(title="Segunda") + '<div class="basis-1/4 px-6 md:px-0"><div class="md:line-clamp-3"><h2><a href="/t">Trunc'
    )
    got = extract_one(page)
    assert [c[1] for c in got] == ["Bolsa sobe", "Segunda", "Trunc"]
    assert [c[0] for c in got] == [0, 1, 2]


def test_unclosed_elements_close_at_parent_end():
    page = ('<div class="basis-1/4 px-6 md:px-0"><div class="line-clamp-1"><div class="x !text-wl-brand-text">Cat'
            '</div><div class="md:line-clamp-3"><h2><a href="/u">T</h2></div></div>'
            + card(title="Next"))
    got = extract_one(page)
    assert got[0] == (0, "T", "/u", "Cat")
    assert got[1][1] == "Next"


def _pages(spark, rows):
    return spark.createDataFrame(
        [(i, url, dt.datetime(2024, 1, 1, 0, 0, i), 200 if html is not None else 503, html)
         for i, (url, html) in enumerate(rows, start=1)],
        NEWS_PAGES,
    )


def test_audit_links_and_documents(spark):
    origin = "https://news.example"
    pages = _pages(spark, [
        (f"{origin}/list?p=1", card() + card(href='href="https://other.example/x"', title="B")
         + card(href='href="//cdn.example/x"', title="C") + card(title="   ")),
        (f"{origin}/list?p=1", "<html><body>layout changed</body></html>"),
        (f"{origin}/list?p=1", None),
    ])
    audit = {r["page_id"]: r for r in C.card_audit(C.page_card_counts(pages)).collect()}
    assert (audit[1]["found"], audit[1]["kept"], audit[1]["skipped"], audit[1]["missing_title"]) == (4, 3, 1, 1)
    assert audit[2]["no_cards"] and not audit[2]["fetch_failed"]
    assert audit[3]["fetch_failed"] and audit[3]["no_cards"] and audit[3]["found"] == 0
    links = {r["raw"]: r["link"] for r in C.absolute_links(C.kept_cards_absolute(pages)).collect()}
    assert links == {
        "/a": f"{origin}/a",
        "https://other.example/x": "https://other.example/x",
        "//cdn.example/x": f"{origin}//cdn.example/x",
    }
    alerts = C.layout_change_alerts(C.page_card_counts(pages)).collect()
    assert [(a["page_id"], a["previous_page_id"], a["previous_found"]) for a in alerts] == [(2, 1, 4)]
    kept = C.kept_cards_absolute(pages)
    docs_a = C.to_news_documents(kept, dt.datetime(2025, 3, 31, 12), "site").collect()
    docs_b = C.to_news_documents(kept, dt.datetime(2025, 4, 1, 12), "site").collect()
    ids_a = {d["_id"] for d in docs_a}
    assert len(ids_a) == len(docs_a) == 3
    assert all(len(i) == 24 and all(ch in "0123456789abcdef" for ch in i) for i in ids_a)
    assert ids_a.isdisjoint({d["_id"] for d in docs_b})


def test_new_cards_per_crawl(spark):
    url = "https://news.example/list"
    pages = _pages(spark, [
        (url, card(href='href="/a"') + card(href='href="/b"', title="B")),
        (url, card(href='href="/b"', title="B") + card(href='href="/c"', title="C") + card(href='href="/c"', title="C")),
        (url, None),
        (url, card(href='href="/a"')),
    ])
    new = sorted((r["page_id"], r["position"], r["link"]) for r in
                 C.new_cards_per_crawl(pages).collect())
    assert new == [
        (1, 0, f"{url[:20]}/a"), (1, 1, f"{url[:20]}/b"),
        (2, 1, f"{url[:20]}/c"), (2, 2, f"{url[:20]}/c"),
        (4, 0, f"{url[:20]}/a"),
    ]


@pytest.mark.parametrize("folder", ("sf0.001", "odd"))
def test_cards_agree_with_a_direct_parse(spark, folder):
    """The distributed extraction equals parsing each page on its own."""
    path = os.path.join(data_root(), folder)
    pages = spark.read.parquet(f"{path}/news_pages.parquet").select("page_id", "html").collect()
    expected = sorted(
        (p["page_id"],) + c for p in pages if p["html"] is not None for c in extract_one(p["html"])
    )
    got = sorted(tuple(r) for r in card_reports.extract_cards(spark, path).collect())
    assert got == expected
    audit = card_reports.card_audit(spark, path)
    assert audit.count() == len(pages)
    totals = audit.agg(F.sum("found"), F.sum("kept")).first()
    assert totals[0] == len(expected)
    assert totals[1] == card_reports.complete_cards(spark, path).count()


def test_previous_in_group_matches_a_window(spark):
    """The skew-safe shift equals a plain window lag, with one hot group."""
    from pyspark.sql import Window

    from tickerlake.operators.sequence import previous_in_group

    rows = [("hot", i // 3, i) for i in range(300)] + [(f"u{i % 7}", i, 1000 + i) for i in range(50)]
    rows.append((None, 5, 2000))
    df = spark.createDataFrame(rows, "g string, t int, id int")
    got = previous_in_group(df, "g", ["t", "id"], ["id", "t"], partitions=9)
    w = Window.partitionBy("g").orderBy("t", "id")
    want = df.select("*", F.lag("id").over(w).alias("prev_id"), F.lag("t").over(w).alias("prev_t"))
    key = lambda r: (str(r[0]), r[1], r[2])
    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, want.collect()), key=key)


@pytest.mark.parametrize("folder", ("sf0.01", "odd"))
def test_crawl_sequence_reports_agree_with_brute_force(spark, folder):
    """Layout alerts and new cards equal a direct walk over each url's crawls."""
    path = os.path.join(data_root(), folder)
    pages = spark.read.parquet(f"{path}/news_pages.parquet").collect()
    by_url = {}
    for p in pages:
        if p["html"] is not None:
            by_url.setdefault(p["url"], []).append(p)
    alerts, new = [], []
    for url, crawls in by_url.items():
        origin = "/".join(url.split("/")[:3])
        crawls.sort(key=lambda p: (p["fetched_at"], p["page_id"]))
        prev_found, prev_links, prev_id = None, None, None
        for p in crawls:
            cards = extract_one(p["html"])
            kept = [(pos, t, l if l.startswith("http") else origin + l, c)
                    for pos, t, l, c in cards if t and l is not None and c is not None]
            if not cards and prev_found:
                alerts.append((p["page_id"], prev_id, prev_found))
            for pos, t, l, c in kept:
                if prev_links is None or l not in prev_links:
                    new.append((p["page_id"], pos, l, t, c))
            prev_found, prev_links, prev_id = len(cards), {k[2] for k in kept}, p["page_id"]
    got_alerts = sorted((r["page_id"], r["previous_page_id"], r["previous_found"])
                        for r in card_reports.layout_change_alerts(spark, path).collect())
    assert got_alerts == sorted(alerts)
    got_new = sorted(tuple(r) for r in card_reports.new_cards_per_crawl(spark, path).collect())
    assert got_new == sorted(new)


def test_selectors_are_parameters(spark):
    page = '<div class="news-card"><div class="cat"><div class="tag-x">Cripto</div></div><div class="ttl"><h2><a href="/z">Z</a></h2></div></div>'
    sel = {"card_classes": ("news-card",), "category_block": "cat", "category_tag_part": "tag-", "title_block": "ttl"}
    assert extract_one(page, sel) == [(0, "Z", "/z", "Cripto")]
    assert extract_one(page) == []
    pages = _pages(spark, [("https://news.example/l", page)])
    assert [tuple(r) for r in C.extract_cards(pages, sel).collect()] == [(1, 0, "Z", "/z", "Cripto")]


@pytest.mark.parametrize("junk", [
    "<!DOCTYPE html><?xml version='1.0'?><![CDATA[ <div> ]]>",
    "<!-- unterminated comment <div class=\"basis-1/4 px-6 md:px-0\">",
    "<div class=\"basis-1/4 px-6 md:px-0\"",
    "</div></div></body></html>",
    "<a href='x' href='y'>",
    "\x00�<<<>>>&&&;&#xZZ;&#99999999;",
])
def test_odd_markup_never_fails(junk):
    # made-up broken markup around one good card
    got = extract_one(junk + card() + junk)
    assert got and got[0][1:] == ("Bolsa sobe", "/a", "Mercados")
