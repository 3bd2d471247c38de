"""Shared lines against a plain count over all lines."""

from __future__ import annotations

import random

import pytest

from tickerlake.llm.line_dedup import WHITE, drop_lines, keep_bitmaps

ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def plain(rows: list) -> list:
    """What is left when every line is compared with all others."""
    def key(line):
        return line.strip(WHITE).translate(ASCII_LOWER)

    holders: dict = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(-1 if doc is None else doc)
    gone = {k: max(v) for k, v in holders.items() if len(k) >= 40 and len(v) >= 5}
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if gone.get(key(x), doc) in (doc, -1 if doc is None else doc)]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def found(docs) -> list:
    return sorted(map(tuple, drop_lines(docs, keep_bitmaps(docs)).collect()), key=str)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_shared_lines_equal_the_plain_count(spark, seed):
    """One line is in most documents, so it spans several ranges."""
    rng = random.Random(seed)
    lines = [f"Shared line É number {k} of more than forty characters" for k in range(12)] + ["short", "", " \t "]

    def line():
        text = rng.choices(lines, [150] + [1] * 14)[0]
        return rng.choice(["", "  ", "\t"]) + (text.replace("a", "A") if rng.random() < 0.2 else text) + rng.choice(["", "\r"])

    rows = [(doc, "\n".join(line() for _ in range(rng.randint(0, 6)))) for doc in range(300)]
    assert found(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)) == plain(rows)


def test_shared_lines_of_odd_rows(spark):
    line = "A line of more than forty characters, shared by all"
    rows = [(k, line) for k in range(4)] + [(3, line), (3, "another text\n" + line), (None, line), (None, "x\n" + line + "\n"), (7, None), (8, ""), (9, "\n\n"), (10, "word " * 40_000), (11, "é\0" * 30)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, pos int, version string")
    assert found(docs) == plain(rows)
    assert found(docs.where("doc_id is not null")) == plain([r for r in rows if r[0] is not None])
    assert found(docs.limit(0)) == []
