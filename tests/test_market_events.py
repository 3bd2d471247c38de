"""Splits, mentions, stored pages and recovered cards on small invented rows."""

from __future__ import annotations

import datetime as dt

from tickerlake.functions.payload import is_json
from tickerlake.operators.cards import extract_cards, recover_cards
from tickerlake.operators.html_cards import DEFAULT_SELECTORS
from tickerlake.operators.mentions import listed_codes, symbol_mentions
from tickerlake.operators.splits import adjust_for_splits
from tickerlake.sources.page_store import scan_pages, write_pages


def test_a_split_leaves_returns_continuous(spark):
    day = dt.date(2024, 7, 1)
    closes = [100.0, 102.0, 51.5, 50.0, 30.0, 300.0, 310.0]  # 2:1, a real fall, 1:10
    rows = [("A", day + dt.timedelta(k), c, c, c, c, 10) for k, c in enumerate(closes)]
    rows += [("B", day, 100.0, None, 100.0, 100.0, None), ("B", day + dt.timedelta(30), 50.0, 50.0, 50.0, 50.0, 1), (None, day, 1.0, 1.0, 1.0, 1.0, 1)]
    quotes = spark.createDataFrame(rows, "symbol string, data_referencia date, open double, high double, low double, close double, volume bigint")
    got = {(r.symbol, r.data_referencia): r for r in adjust_for_splits(quotes).collect()}
    factors = [got["A", day + dt.timedelta(k)].factor for k in range(7)]
    assert factors == [5.0, 5.0, 10.0, 10.0, 10.0, 1.0, 1.0]
    assert got["A", day].close == 500.0 and got["A", day].volume == 2.0
    assert got["B", day].factor == got[None, day].factor == 1.0 and got["B", day].high is None
    assert adjust_for_splits(quotes.limit(0)).count() == 0


def test_headlines_name_whole_codes_only(spark):
    asked = spark.createDataFrame([(" zabc3.sa",), ("ZABC3.SA",), ("^IDX",), ("AB-C",), ("AB",), ("--",), (None,)], "symbol string")
    codes = listed_codes(asked)
    assert {r.code for r in codes.collect()} == {"ZABC3", "^IDX", "AB-C", "AB"}
    texts = ["ZABC34 sobe", "(zabc3) e zabc3 caem", "\u00e9zabc3", "ab-c", "^idx", "x^idx", "idx", "ab-cd", None, ""]
    news = spark.createDataFrame(list(enumerate(texts)), "id int, headline string")
    assert sorted((r.id, r.symbol) for r in symbol_mentions(news, codes).collect()) == [(1, "ZABC3"), (3, "AB"), (3, "AB-C"), (4, "^IDX"), (7, "AB")]


def test_stored_pages_come_back_exactly(spark, tmp_root):
    pages = [(1, "https://a.example/x?p=1&q=\u00e9%20+", "<p>\r\n e\u0301 \n\n"), (2, "u" * 900, ""), (3, "u", None), (4, None, "\ufeff x"), (5, "-", "same"), (6, "-", "same")]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    write_pages(table.repartition(3), f"{tmp_root}/store")
    kept = sorted(p for p in pages if p[2] is not None)
    assert sorted(map(tuple, scan_pages(spark, f"{tmp_root}/store").collect())) == kept
    write_pages(table.where("page_id = 1").selectExpr("page_id + 10 as page_id", "url", "html"), f"{tmp_root}/store")
    assert scan_pages(spark, f"{tmp_root}/store").count() == len(kept) + 1


def card(title: str, link: str, category: str, names: dict) -> str:
    return (
        f'<div class="{" ".join(names["card_classes"])}"><div class="{names["category_block"]}"><div class="{names["category_tag_part"]}">{category}</div></div>'
        f'<div class="{names["title_block"]}"><h2><a href="{link}">{title}</a></h2></div></div>'
    )


def test_cards_are_found_again_after_renamed_classes(spark):
    renamed = {k: ["q1", "q2"] if k == "card_classes" else f"z-{k}" for k in DEFAULT_SELECTORS}
    listed = [("One", "/1", "Mercados"), ("Two", "/2", "Economia"), ("", "/3", "Mercados"), ("Four", "", "Mercados")]

    def page(names: dict) -> str:
        return f"<html><body><nav>Mercados</nav><main>{''.join(card(*c, names) for c in listed)}</main></body></html>"

    single = card("Alone", "/9", "Mercados", renamed)
    pages = spark.createDataFrame([(1, page(DEFAULT_SELECTORS)), (2, page(renamed)), (3, single), (4, None), (5, "")], "page_id bigint, html string")
    known = {tuple(r)[1:] for r in extract_cards(pages).collect() if r.titulo}
    found = recover_cards(pages).collect()
    assert {r.page_id for r in found} == {2} and {tuple(r)[1:] for r in found} == known


def test_text_that_closes_the_frame_is_no_json(spark):
    texts = ['{"a":1},0] junk', '{"a":1}', "1,0]", "", None, '{"a":1} {"b":2}', "[1,2]"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(is_json("t")).collect()
    assert [r[0] for r in got] == [False, True, False, False, False, False, True]
