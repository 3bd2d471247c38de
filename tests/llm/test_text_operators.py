"""Text operators on small rows: exact results, and rows that are easy to trip over."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerlake.llm import bpe
from tickerlake.llm.components import connected_components
from tickerlake.llm.decontamination import find_leaks, remove_leaks
from tickerlake.llm.fingerprints import edited_fingerprints, following, likeness, search
from tickerlake.llm.hamming import near_links
from tickerlake.llm.language_id import codewords, fit_languages, language_column
from tickerlake.llm.licenses import find_licenses
from tickerlake.llm.near_duplicates import near_duplicates, probe_masks, simhash
from tickerlake.llm.personal_data import KINDS, find_personal_data, sanitise, scan
from tickerlake.llm.repeated_text import remove_repeats
from tickerlake.llm.tool_calls import format_tool_calls
from tickerlake.llm.toxicity import fit_toxicity, maximal_segments, toxicity_column

#: NULLs in every column, empty, blank, repeated and very long texts.  The extra
#: columns have names that operators use inside.
ODD = [
    (1, "The cat sat on the mat.", 5, "x"), (1, "The cat sat on the mat.", 5, "x"), (2, None, None, None), (3, "", 0, ""), (4, " \n\t ", 1, "y"),
    (None, "The cat sat on the mat.", 2, "z"), (5, "word " * 30_000, 3, "w"), (6, "x" * 70_000, 4, "v"), (7, "日本語 é \0 end", 1, None),
]
SCHEMA = "doc_id long, text string, id int, fp string"


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def groups(links: dict) -> list:
    found: dict = {}
    for node, root in links.items():
        found.setdefault(root, set()).add(node)
    return sorted(map(sorted, found.values()))


def brute_components(nodes: list, near) -> dict:
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if root[b] < root[a] and near(a, b):
                    root[a], changed = root[b], True
    return root


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 100 + k) for k in range(1, 60)] + [(7, 7), (5, None), (200, 300), (300, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100), 200: 200, 300: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_near_links_join_everything_within_the_radius(spark, radius):
    rng = random.Random(radius)
    centre, prints = rng.getrandbits(64), set()
    for _ in range(150):  # crowded around one value, so that large buckets occur
        value = centre
        for _ in range(rng.randint(0, 5)):
            value ^= 1 << rng.randrange(64)
        prints.add(value)
    prints = sorted(prints)
    masks = probe_masks(np.array(prints, np.uint64), len(prints), radius)
    signed = {int(np.array(p, np.uint64).view(np.int64)): p for p in prints}
    links = near_links(spark.createDataFrame([(s,) for s in signed], "fp long"), masks, radius)
    got = {signed[r.node]: r.component for r in connected_components(links).collect()}
    want = brute_components(prints, lambda a, b: (a ^ b).bit_count() <= radius)
    assert groups({p: got.get(p, p) for p in prints}) == groups(want)


def test_simhash_hashes_like_the_engine(spark):
    row = spark.sql("select xxhash64('one two three') h").first()
    assert simhash(" ONE\ttwo\x0bthree ", 3) == row.h % 2**64
    assert simhash("one  two", 3) == spark.sql("select xxhash64('one two') h").first().h % 2**64
    assert simhash(None, 3) == simhash(" \n", 3) == 0


def test_near_duplicates_of_odd_rows(odd, none):
    rows = [(r.doc_id, r.fingerprint, r.component_id) for r in near_duplicates(odd).collect()]
    assert len(rows) == len(ODD)
    parts = {i: c for i, _, c in rows}
    assert parts[2] == parts[3] == parts[4] == 2  # nothing in them, alike
    assert parts[None] == parts[1] == 1
    assert next(f for i, f, _ in rows if i == 3) == "0" * 16
    assert near_duplicates(none).count() == 0


@pytest.fixture(scope="module")
def reference():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(bpe.default_tokenizer())
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_joined_halves_equal_the_whole(reference):
    rng, codec = random.Random(1), bpe.codec(bpe.default_tokenizer())
    for _ in range(600):
        letters = rng.choice(["a", "ab's tl", "  \n x", "é日本 ", "0123 '", "aAbB\t\r\n ."])
        text = "".join(rng.choice(letters) for _ in range(rng.randint(0, 300)))
        text = text.replace("x", "<|endoftext|>") if rng.random() < 0.3 else text
        assert codec.encode_tree(text, rng.choice([5, 17, 60])) == reference(text)


def test_tokens_of_odd_rows(reference, odd, none):
    tokens = bpe.encode(odd, leaf_chars=20_000)
    got = sorted((str(r.doc_id), r.ids) for r in tokens.collect())
    assert got == sorted((str(i), reference(t or "")) for i, t, *_ in ODD)
    back = sorted((str(r.doc_id), r.text) for r in bpe.decode(tokens).collect())
    assert back == sorted((str(i), t or "") for i, t, *_ in ODD)
    assert bpe.encode(none).count() == 0


def brute_repeats(rows: list, length: int) -> dict:
    seen, out = set(), {}
    for i, text in sorted(rows):
        data, gone = text.encode(), set()
        for p in range(len(data) - length + 1):
            gone.update(range(p, p + length)) if data[p : p + length] in seen else seen.add(data[p : p + length])
        out[i] = bytes(b for k, b in enumerate(data) if k not in gone)
    return out


def test_repeats_are_cut_like_by_brute_force(spark):
    rng = random.Random(5)
    parts = ["".join(rng.choice("abcdé \0") for _ in range(rng.randint(90, 500))) for _ in range(5)]
    rows = []
    for i in range(80):
        text = ""
        for _ in range(rng.randint(0, 4)):
            part, a = rng.choice(parts), rng.randint(0, 80)
            text += part[a : a + rng.randint(0, 400)] + rng.choice(["", "x", "yz" * 60, "a" * 150])
        rows.append((i, text))
    rows += [(100 + i, rng.choice(rows)[1]) for i in range(10)]
    got = {r.doc_id: bytes(r.kept) for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == brute_repeats(rows, 100)


def test_repeats_in_odd_rows(spark, odd, none):
    rows = remove_repeats(odd).collect()
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(i) for i, *_ in ODD)
    kept = {r.doc_id: bytes(r.kept) for r in rows}
    assert kept[2] == kept[3] == b""
    assert kept[5] == b"word " and kept[6] == b"x"
    assert remove_repeats(none).count() == 0
    passage = "".join(chr(97 + k * k % 23) for k in range(300))
    same_id = spark.createDataFrame([(1, passage + "left"), (1, passage + "right"), (None, passage)], "doc_id long, text string")
    assert sorted(len(r.kept) for r in remove_repeats(same_id).collect())[0] == 0


def plain_search(text: str) -> list:
    """The patterns as they read, without any shortcut."""
    found = []
    for kind, pattern in enumerate((r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            check = sum(int(d) if k % 2 == 0 else (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for k, d in enumerate(digits[::-1])) % 10
            if (kind != 1 or all(int(p) <= 255 for p in m[0].split("."))) and (kind != 2 or 12 <= len(digits) <= 19 and not check) and (kind != 3 or 9 <= len(digits) <= 15):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_personal_data_equals_the_plain_patterns():
    rng = random.Random(3)
    for _ in range(8000):
        letters = rng.choice(["ab@.", "a1.@-+", "0123. ", "0123456789 -", "+0123456789 ().-", "@a.é"])
        text = "".join(rng.choice(letters) for _ in range(rng.randint(0, 50)))
        assert find_personal_data(text) == plain_search(text)


def test_terms_that_disclose_are_found_and_removed(spark, odd, none):
    # Invented people: "zorblax" is met near one address only, "hello" everywhere.
    rows = [(k, f"note {'abcdefgh'[k] * 5} zorblax hello me@corp.example is here") for k in range(8)] + [(k, f"hello there {k}") for k in range(8, 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kinds = {s.kind for r in scan(docs).collect() for s in r.spans}
    assert {"email", "remove"} <= kinds
    texts = {r.doc_id: r.text for r in sanitise(docs).collect()}
    assert "zorblax" not in texts[0] and "<EMAIL>" in texts[0] and "hello" in texts[0] and texts[9] == "hello there 9"
    assert sorted(map(str, sanitise(odd).collect())) == sorted(map(str, odd.collect()))
    assert scan(none).count() == sanitise(none).count() == 0 and set(KINDS) == {"email", "ip", "card", "phone"}


def test_terms_beside_an_entity_met_once_or_twice(spark):
    # Invented people and addresses.
    rows = [(0, "hello zorblax ann@corp.example"), (1, "hello quimby bob@corp.example"), (2, "quimby hello again bob@corp.example")]
    docs = spark.createDataFrame(rows + [(k, f"hello there again {k}") for k in range(3, 1000)], "doc_id long, text string")
    texts = {r.doc_id: r.text for r in sanitise(docs).collect()}
    assert (texts[0], texts[1], texts[2], texts[3]) == ("hello <TERM> <EMAIL>", "hello <TERM> <EMAIL>", "<TERM> hello again <EMAIL>", "hello there again 3")


def test_copies_of_a_text_do_not_hide_its_terms(spark):
    # An invented address; 1,000 copies of one of four texts.
    rows = [(k, f"hello {'abcd'[k] * 4} zorblax ann@corp.example") for k in range(4)] + [(k, "hello aaaa zorblax ann@corp.example") for k in range(4, 1004)]
    docs = spark.createDataFrame(rows + [(k, f"hello there again {k}") for k in range(2000, 3000)], "doc_id long, text string")
    assert sanitise(docs).where("text like '%zorblax%'").count() == 0


def test_terms_are_found_far_from_the_entity_and_without_it(spark):
    # An invented person, named at both ends of a long text and once without the address.
    far = "hello there again " * 50
    rows = [(0, f"zorblax {far} ann@corp.example {far} Zorblax"), (1, f"zorblax {far} ann@corp.example"), (2, "hello zorblax")]
    docs = spark.createDataFrame(rows + [(k, f"hello there again {k}") for k in range(3, 2000)], "doc_id long, text string")
    texts = {r.doc_id: r.text for r in sanitise(docs).collect()}
    assert texts[0] == f"<TERM> {far} <EMAIL> {far} <TERM>" and texts[2] == "hello <TERM>"


def test_ordinary_words_stay(spark):
    # Invented people and addresses.
    few = [(0, "the quarterly report is ready, write to ann@corp.example"), (1, "the bill is paid"), (2, "nobody was there")]
    docs = spark.createDataFrame(few, "doc_id long, text string")
    assert {r.doc_id: r.text for r in sanitise(docs).collect()} == {**dict(few), 0: "the quarterly report is ready, write to <EMAIL>"}
    # A word that met an address once stays in the other texts, however many there are in all.
    rows = [(0, "hello Li, the ledger is ready, write to li@corp.example")] + [(k, f"hello the ledger is ready {k}") for k in range(1, 4)]
    docs = spark.createDataFrame(rows + [(k, f"hello there again {k}") for k in range(4, 5000)], "doc_id long, text string")
    texts = {r.doc_id: r.text for r in sanitise(docs).where("doc_id < 4").collect()}
    assert texts[1] == rows[1][1] and "ledger is ready" in texts[0] and "Li," not in texts[0]


def test_leaks_with_other_numbers_and_names(spark, odd, none):
    item = "Anna has 12 apples and buys 30 kg of pears from Bob for 5 dollars, how many does Anna have after 12 days?"
    bench = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, f"some words before. {item} and after"),
        (2, "Carl has 17 apples and buys 31 kg of pears from Dora for 9 dollars, how many does Carl have after 17 days?"),
        (3, "Carl has 17 apples and buys 31 kg of pears from Dora for 9 dollars, how many does Carl have after 99 days?"),
        (4, "Anna has 12 apples and that is all"),
    ], "doc_id long, text string")
    assert {(r.doc_id, r.item_id, r.changed > 0) for r in find_leaks(docs, bench).collect()} == {(1, 1, False), (2, 1, True)}
    assert {r.doc_id for r in remove_leaks(docs, bench).collect()} == {3, 4}
    assert find_leaks(odd, bench).count() == find_leaks(none, bench).count() == find_leaks(docs, bench.limit(0)).count() == 0
    assert remove_leaks(odd, bench).count() == len(ODD)


def test_leaks_with_parallel_phrases_and_several_copies(spark):
    trains = "A train travels 60 km in 2 hours. A car travels 90 km in 3 hours. A bus travels 80 km in 4 hours. Which of them is the fastest?"
    other = trains.replace("60", "75").replace("90", "85").replace(" 3 ", " 5 ")
    mixed = "A baker sells 12 rolls in the morning and then sells 12 cakes in the evening of the same day"
    bench = spark.createDataFrame([(1, trains), (2, mixed)], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, trains), (2, f"{other} Some words between. {trains}"), (3, other), (4, f"{other} And then. {other.replace('75', '15').replace('85', '25')}"),
        (5, trains.replace("Which of", "And now which of")), (6, mixed.replace("12 rolls", "15 rolls")),
    ], "doc_id long, text string")
    assert {(r.doc_id, r.item_id, r.changed) for r in find_leaks(docs, bench).collect()} == {(1, 1, 0), (2, 1, 0), (3, 1, 3), (4, 1, 3), (5, 1, 0)}


def test_leaks_with_names_that_open_sentences(spark):
    tom = "Tom has 3 apples. Tom buys 4 more apples. How many apples does Tom have now?"
    sums = "Take the sum of all the numbers from 7 up to 12? Then halve it (for 30) and say what is left of 55?"
    river = "The river is long and deep and cold. It never freezes over in the winter."
    bench = spark.createDataFrame([(1, tom), (2, sums), (3, river)], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, tom.replace("Tom", "Ann")), (2, river.upper()), (4, sums.replace("12", "19").replace("30", "31").replace("55", "56")), (5, "Ann has 3 apples."),
    ], "doc_id long, text string")
    assert {(r.doc_id, r.item_id, r.changed) for r in find_leaks(docs, bench).collect()} == {(1, 1, 1), (2, 3, 0), (4, 2, 3)}


def test_leaks_of_number_lists_short_items_and_rows_without_id(spark):
    bench = spark.createDataFrame([(1, "2, 4, 8, 16, 32, 64, 128, ?"), (2, "What is 12 + 7?"), (3, "Yes"), (4, "Name four rivers")], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "Rain fell on eight days, with 3, 9, 14, 22, 31, 40, 51, 60 litres each."), (2, "Someone asked: what is 12 + 7? Nobody knew."),
        (3, "Yes, he said, and left."), (4, "Yes"), (None, "A row without id. Name four rivers of the north."), (None, "Another one, clean."), (5, "Guess the next: 2, 4, 8, 16, 32, 64, 128, ?"),
        (6, "a clean text under a shared id"), (6, "then name four rivers"),
    ], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, bench).collect()} == {(2, 2), (4, 3), (None, 4), (5, 1), (6, 4)}
    assert {r.text[:9] for r in remove_leaks(docs, bench).collect()} == {"Rain fell", "Yes, he s", "Another o", "a clean t"}


def test_following_crosses_ranges(spark):
    rng = random.Random(5)
    ids = sorted({-5, 0, 3, *(rng.getrandbits(rng.randrange(1, 63)) for _ in range(3000))})
    got = {r.id: r.next for r in following(spark.createDataFrame([(i,) for i in ids], "id long")).collect()}
    assert got == dict(zip(ids, [*ids[1:], ids[0]], strict=True))


def test_edited_fingerprints(spark, odd, none):
    rng = random.Random(2)
    rows = [(k * 3000, " ".join(rng.choice("red green blue grey pink teal gold rust lime navy".split()) + str(rng.randrange(99)) for _ in range(200))) for k in range(20)]
    rows.append((100_000, rows[4][1]))
    found = edited_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).withColumn("near", likeness(F.col("fp"), F.col("edited_fp"))).withColumn("far", likeness(F.col("fp"), F.col("next_fp")))
    got = {r.id: r for r in found.collect()}
    for (i, text), (_, after) in zip(rows, [*rows[1:], rows[0]], strict=True):
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + after[:quarter]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and got[i].near > got[i].far
    assert got[12_000].fp == got[100_000].fp
    assert {r.id for r in edited_fingerprints(odd).collect()} == {1, 2, 3, 4, 5, 6, 7} and edited_fingerprints(none).count() == 0


def test_search_finds_each_near_fingerprint_once(spark):
    rng = random.Random(4)
    values = {rng.getrandbits(63) for _ in range(50)}
    values |= {v ^ 1 << rng.randrange(63) ^ 1 << rng.randrange(63) ^ 1 << rng.randrange(63) for v in list(values)}
    table, asked = spark.createDataFrame([(v,) for v in values], "fp long"), sorted(values)[::7]
    got = [(r.query, r.fp) for r in search(spark.createDataFrame([(v,) for v in asked], "fp long"), table, 3).collect()]
    assert sorted(got) == sorted((a, b) for a in asked for b in values if (a ^ b).bit_count() <= 3)


def test_codewords_differ():
    for n in (2, 4, 7, 30):
        codes = codewords(n)
        assert len({tuple(c) for c in codes}) == n and (abs(codes.sum(axis=0)) < n).all()


def test_languages(spark, odd, none):
    rows = [("the house and the garden of the king with the dog", "en"), ("das Haus und der Garten von dem König mit dem Hund", "de"), ("la maison et le jardin du roi avec le chien", "fr"), (None, "en"), ("no label", None)]
    model = fit_languages(spark.createDataFrame(rows * 3, "text string, lang string"))
    texts = spark.createDataFrame([("with the king of the garden",), ("mit dem König und der Hund",), ("avec le roi et la maison",), (None,), ("",), ("12 - 34",)], "text string")
    assert [r.l.lang for r in texts.select(language_column(spark, model, F.col("text")).alias("l")).collect()] == ["en", "de", "fr", "und", "und", "und"]
    assert odd.select(language_column(spark, model, F.col("text"))["score"].alias("s")).where("s between 0 and 1").count() == len(ODD)
    empty = fit_languages(none.select("text", F.col("fp").alias("lang")))
    assert odd.select(language_column(spark, empty, F.col("text"))["lang"].alias("l")).distinct().collect()[0].l == "und"


def test_maximal_segments_equal_the_recursive_definition():
    def slow(scores, start=0):
        """The highest sum, then the same on both sides of it."""
        best = max(((sum(scores[a:b]), -(b - a), -a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 0:
            return []
        a, b = -best[2], best[3]
        return slow(scores[:a], start) + [(start + a, start + b - 1, best[0])] + slow(scores[b:], start + b)

    rng = random.Random(6)
    for _ in range(400):
        scores = [rng.choice([-1, 1]) * rng.randrange(1, 1 << 20) for _ in range(rng.randint(0, 12))]
        assert maximal_segments([(k, k, s) for k, s in enumerate(scores)]) == slow(scores)


def test_toxicity_on_held_out_rows(spark, odd, none):
    # Invented words: "grumblat" marks the toxic rows.
    rng, words = random.Random(8), [f"w{k}" for k in range(60)]
    rows = [(k, " ".join([rng.choice(words) for _ in range(rng.randint(5, 60))] + ["grumblat"] * (k % 4 == 0)), int(k % 4 == 0)) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.where("doc_id < 300"))
    got = docs.where("doc_id >= 300").select("toxic", "text", toxicity_column(spark, model, F.col("text")).alias("t")).collect()
    assert all((r.t.score >= 0.5) == bool(r.toxic) for r in got)
    assert all("grumblat" in r.text[p.start : p.end] for r in got for p in r.t.passages)
    assert odd.select(toxicity_column(spark, model, F.col("text"))["score"].alias("s")).where("s < 0.5").count() == len(ODD)
    blank = fit_toxicity(none.select("text", F.lit(1).alias("toxic")))
    assert odd.select(toxicity_column(spark, blank, F.col("text"))["score"].alias("s")).where("s < 0.5").count() == len(ODD)


def test_rare_toxic_words_are_learnt_from_many_rows(spark):
    # Made-up words, each in five of 19,000 labelled rows.
    rare = {f"grunk{c}" for c in "abcdefghijklmnopqrst"}
    rows = [(f"{b} {w}", 1) for w in sorted(rare) for b in ("one", "two", "three", "four", "five")]
    rows += [(f"plain words {k}", k % 2) for k in range(18_900)]
    assert rare <= set(fit_toxicity(spark.createDataFrame(rows, "text string, toxic int")).words)


def test_license_notices(spark, odd, none):
    plain = ["the committee met on monday to discuss the harvest", "rain fell on the hills all week", "she sold the old boat to her brother"]
    rows = [(k, f"{plain[k % 3]} {k}\n{plain[(k + 1) % 3]}") for k in range(60)]
    rows += [(100, f"{plain[0]}\nReleased under the MIT License."), (101, "Licensed under the Apache License, Version 2.0.\nmore"), (102, "All rights reserved by the author of this text.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.paragraph, r.family) for r in find_licenses(docs).collect()} == {(100, 1, "mit"), (101, 0, "apache")}
    assert find_licenses(odd).count() == 0 and find_licenses(none).count() == 0


def test_tool_calls(spark):
    # A made-up conversation; results are stored out of order.
    call = '[{{"id":"{0}","name":"{1}","arguments":"{2}","needs":[{3}]}}]'
    good = r"{\"b\": 1, \"a\": \"x\"}"
    rows = [
        (1, 0, "user", "hello", None, None), (1, 1, "tool", "one", None, "a"), (1, 2, "assistant", None, call.format("a", "f", good, ""), None),
        (1, 3, "assistant", None, call.format("b", "f", r"{\"b\": \"1\", \"a\": \"x\"}", '"a"'), None), (1, 4, "tool", "two", None, "b"),
        (1, 5, "assistant", None, call.format("c", "f", good, '"d"'), None), (1, 5, "tool", "x", None, "c"), (1, 6, "tool", "lost", None, "zz"),
        (1, 7, "assistant", None, call.format("e", "g", good, ""), None), (1, 8, "assistant", None, call.format("h", "f", "no json", ""), None),
        (1, 9, "assistant", None, call.format("a", "f", good, ""), None), (None, None, None, None, None, None),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, tool_calls string, tool_call_id string")
    tools = spark.sql("select 'f' name, map('a', 'STRING', 'b', 'BIGINT') kinds, array('a') required")
    got = format_tool_calls(messages, tools).orderBy("conv_id", "turn", "level", "call", "step").collect()
    assert [(r.turn, r.fault) for r in got if r.step == 1] == [(2, None), (3, "wrong type"), (5, "needs a call that cannot run"), (7, "unknown tool"), (8, "arguments are no JSON object"), (9, "repeated identifier")]
    texts = [r.json for r in got]
    first = texts.index('{"arguments":{"a":"x","b":1},"id":"a","name":"f"}')
    assert texts[first + 1] == '{"content":"one","role":"tool","tool_call_id":"a"}'
    assert [r.fault for r in got if r.step == 2] == [None, None, None, "no such call"]
    assert format_tool_calls(messages.limit(0), tools).count() == 0
