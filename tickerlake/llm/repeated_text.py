"""Removal of long passages that occur earlier in a corpus.

A passage counts as repeated when it has at least ``length`` bytes.  Comparing
every position with every other would move many times the text, so positions
meet through anchors: the smallest hash among the short byte strings inside a
window depends on the window alone, hence equal windows share their anchor, and
only about one position in 35 is one.  Texts around anchors that occur more
than once then go to one place for each anchor.  There a suffix array with its
common prefixes is scanned with a stack: every interval of suffixes that share
``length`` bytes or more is a repeated string with all its occurrences, and it
is maximal when the bytes before them differ.  All but the first occurrence of
each maximal repeat are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.session import checkpoint_dir

#: Bytes of the short strings whose hashes choose the anchors.
ANCHOR = 32
#: Rows of anchor surroundings handled at once; a larger group is never split.
CHUNK = 15_000
#: Unused high bytes of a key compress away.  Two anchors that share a key by
#: chance only cost a comparison, and 48 bits keep that rare up to 10**12 anchors.
KEY_BITS = np.uint64((1 << 48) - 1)
_FACTOR = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """64-bit polynomial hash of every string of ``width`` bytes, by doubling."""
    power, block, done, size, out = _FACTOR, _BYTE_CODES[data], 0, 1, None
    while True:
        if width & size:
            if out is None:
                out = block
            else:
                n = len(data) - done - size + 1
                out = out[:n] * np.uint64(power) + block[done : done + n]
            done += size
        if done == width:
            return out
        block = block[:-size] * np.uint64(power) + block[size:]
        power, size = power * power % 2**64, 2 * size


def find_anchors(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share an anchor: (hash, first window, windows).

    ``data`` holds several texts; ``ends`` are their ends.  Windows over the end
    of a text are left out.
    """
    if len(data) < length:
        return (np.empty(0, np.uint64),) * 3
    hashes = rolling_hashes(data, ANCHOR)
    places = np.arange(len(hashes), dtype=np.uint64)
    least = (hashes * np.uint64(0xD6E8FEB86659FD93)) & np.uint64(0xFFFFFFFF00000000) | places
    width, size = length - ANCHOR + 1, 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < width:
        least = np.minimum(least[: len(least) - (width - size)], least[width - size :])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    window = np.arange(len(anchor))
    text = np.searchsorted(ends, window, side="right")
    inside = window + length <= ends[text]
    window, anchor, text = window[inside], anchor[inside], text[inside]
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])) if len(window) else window
    return hashes[anchor[new]], window[new], np.diff(np.append(new, len(window)))


def maximal_repeats(data: np.ndarray, starts: np.ndarray, avail: np.ndarray, linked: np.ndarray, length: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """Suffix order, and (first, last, bytes) of every maximal repeat within it.

    Suffix k is the ``avail[k]`` bytes from ``starts[k]``; ``linked`` tells that
    the byte before it belongs to the same text as known here.
    """
    widest = int(avail.max())
    order = np.argsort(avail, kind="stable")
    rows = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(widest, np.uint8)), widest)[starts[order]]
    rows[np.arange(widest) >= avail[order, None]] = 0
    # Shorter suffixes come first among equal ones, so all that share a prefix
    # stay together even where texts hold zero bytes.
    by_text = np.argsort(rows.view(f"S{widest}").ravel(), kind="stable")
    order, rows = order[by_text], rows[by_text]
    differ = rows[1:] != rows[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), widest)
    common = np.minimum(common, np.minimum(avail[order[1:]], avail[order[:-1]]))
    before = np.where(linked[order], data[starts[order] - 1].astype(np.int64), -1 - np.arange(len(order)))
    changes = np.concatenate([[0], np.cumsum(before[1:] != before[:-1])]).tolist()
    found: list[tuple[int, int, int]] = []
    stack: list[tuple[int, int]] = []
    # Only places where enough is shared matter; a gap closes every interval.
    last = -1
    places = np.flatnonzero(common >= length)
    for k, shared in zip(places.tolist(), common[places].tolist(), strict=True):
        if k != last + 1:
            while stack:
                depth, left = stack.pop()
                if changes[last + 1] > changes[left]:
                    found.append((left, last + 1, depth))
        left = k
        while stack and stack[-1][0] > shared:
            depth, left = stack.pop()
            if changes[k] > changes[left]:
                found.append((left, k, depth))
        if not stack or stack[-1][0] < shared:
            stack.append((shared, left))
        last = k
    while stack:
        depth, left = stack.pop()
        if changes[last + 1] > changes[left]:
            found.append((left, last + 1, depth))
    return order, found


def merge_spans(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Union of spans within each document, touching ones joined."""
    if not len(doc):
        return doc, start, end
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    number = np.cumsum(np.concatenate([[0], doc[1:] != doc[:-1]]))
    shift = number * (int(end.max()) + 1)
    reach = np.maximum.accumulate(end + shift)
    first = np.flatnonzero(np.concatenate([[True], (start + shift)[1:] > reach[:-1]]))
    final = np.append(first[1:], len(doc)) - 1
    return doc[first], start[first], reach[final] - shift[final]


def repeated_spans(doc: np.ndarray, start: np.ndarray, texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of all but the first occurrence of each repeat among the texts.

    Text k stands at byte ``start[k]`` of document ``doc[k]``.
    """
    none = (np.empty(0, np.int64),) * 3
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    windows = sizes - length + 1
    begin = np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(texts)), windows)
    inner = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    place = begin[row] + inner
    hashes = rolling_hashes(data, length)[place]
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    again = np.zeros(len(row), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    row, inner, place = row[again], inner[again], place[again]
    if not len(row):
        return none
    order, found = maximal_repeats(data, place, sizes[row] - inner, inner > 0, length)
    if not found:
        return none
    left, right, depth = np.array(found, np.int64).T
    count = right - left + 1
    group = np.repeat(np.arange(len(found)), count)
    member = order[np.repeat(left - np.cumsum(count) + count, count) + np.arange(len(group))]
    at_doc, at_byte = doc[row[member]], start[row[member]] + inner[member]
    ranked = np.lexsort((at_byte, at_doc, group))
    group, at_doc, at_byte = group[ranked], at_doc[ranked], at_byte[ranked]
    head = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    # The same place can come twice, from repeated rows; it isn't its own repeat.
    later = (at_doc != at_doc[head][group]) | (at_byte != at_byte[head][group])
    return merge_spans(at_doc[later], at_byte[later], at_byte[later] + depth[group[later]])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """Every text without the bytes covered by a repeat that starts earlier.

    Returns ``id_col``, ``n_bytes``, ``spans`` (removed runs of bytes, end
    exclusive, in order) and ``kept`` (binary, as a cut can fall inside a
    character).  Earlier means a smaller id, or an earlier start in the same
    document; matches never cross documents.  Ids are whole numbers; NULL ids
    come last.  Rows equal in id and text are one document and get one result
    each; different texts under one id follow each other in a fixed order.  NULL
    texts are empty, and other columns are ignored.  ``length`` is at least 64.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be at least {2 * ANCHOR}")
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)).alias("doc"),
        F.xxhash64(text).alias("a"), F.xxhash64(text, F.lit(1)).alias("b"), text.alias("text"),
    )
    # Whole copies need no search: all of a copy occurs in the first one.
    sizes = rows.select("doc", "a", "b", F.octet_length("text").cast("long").alias("n")).distinct()
    first = sizes.groupBy("a", "b", "n").agg(F.min("doc").alias("first"))
    earlier = Window.partitionBy("doc").orderBy("a", "b").rowsBetween(Window.unboundedPreceding, -1)
    placed = sizes.join(first, ["a", "b", "n"]).withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    known = placed.groupBy("doc").agg(F.collect_list(F.struct("a", "b", "offset", (F.col("first") < F.col("doc")).alias("copy"))).alias("parts")).checkpoint()
    # All three passes over the texts read the columns of this one exchange.
    part = F.filter("parts", lambda p: (p["a"] == F.col("a")) & (p["b"] == F.col("b")))[0]
    texts = rows.repartition("doc").join(known, "doc").select("id", "doc", "a", "b", "text", part["offset"].alias("offset"), part["copy"].alias("copy"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, offset, data, ends in _packed(batch):
                keys, window, count = find_anchors(data, ends, length)
                k = np.searchsorted(ends, window, side="right")
                begin = np.append(0, ends[:-1])[k]
                yield pa.RecordBatch.from_arrays([pa.array((keys & KEY_BITS).astype(np.int64)), pa.array(doc[k]), pa.array(offset[k] + window - begin), pa.array(count.astype(np.int32))], ["key", "doc", "start", "windows"])

    runs = texts.mapInArrow(anchors, "key long, doc long, start long, windows int")
    shared = runs.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    wanted = runs.join(shared, "key").groupBy("doc").agg(F.collect_list(F.struct("start", "windows", "key")).alias("runs"))

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # An occurrence of surroundings already sent from this task, earlier in
        # the corpus, is a repeat as a whole.  It needs no partner elsewhere, so
        # very many copies of a passage make few rows for its anchor.
        sent: dict[bytes, tuple[int, int]] = {}
        for batch in batches:
            out: list[tuple[int, int, int, int, bytes | None]] = []
            for doc, offset, text, listed in zip(*(batch[c] for c in ("doc", "offset", "text", "runs")), strict=True):
                if not listed.is_valid:
                    continue
                doc, offset, data = doc.as_py(), offset.as_py(), text.as_buffer().to_pybytes()
                for run in listed.as_py():
                    at = run["start"] - offset
                    if not 0 <= at < len(data):
                        continue
                    around = data[at : at + run["windows"] + length - 1]
                    here = (doc, run["start"])
                    if sent.get(around, here) < here:
                        out.append((hash(here) & int(KEY_BITS), *here, len(around), None))
                    else:
                        sent[around] = here
                        out.append((run["key"], *here, len(around), around))
            columns = list(zip(*out, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()), strict=True)], ["key", "doc", "start", "size", "around"])

    pieces = texts.join(wanted, "doc", "left").mapInArrow(surroundings, "key long, doc long, start long, size int, around binary")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_keys(batches):
            doc, start, size = (table[c].to_numpy() for c in ("doc", "start", "size"))
            texts_here = table["around"].to_pylist()
            told = np.array([t is None for t in texts_here])
            spans = [(doc[told], start[told], start[told] + size[told])]
            if not told.all():
                spans.append(repeated_spans(doc[~told], start[~told], [t for t in texts_here if t is not None], length))
            merged = merge_spans(*(np.concatenate(c) for c in zip(*spans, strict=True)))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in merged], ["doc", "start", "end"])

    spans = (
        pieces.repartition("key").sortWithinPartitions("key").mapInArrow(search, "doc long, start long, end long")
        .groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("found"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            sizes, removed, kept = [], [], []
            for offset, copy, text, found in zip(*(batch[c] for c in ("offset", "copy", "text", "found")), strict=True):
                data, offset = text.as_buffer().to_pybytes() if text.as_buffer() else b"", offset.as_py()
                if copy.as_py() and len(data) >= length:
                    gone = [(0, len(data))]
                else:
                    own = np.array([(s["start"], s["end"]) for s in found.as_py() or ()], np.int64).reshape(-1, 2) - offset
                    own = own[(own[:, 0] >= 0) & (own[:, 0] < len(data))]
                    gone = list(zip(*(c.tolist() for c in merge_spans(np.zeros(len(own), np.int64), own[:, 0], own[:, 1])[1:]), strict=True))
                edges = [0, *(x for span in gone for x in span), len(data)]
                sizes.append(len(data))
                removed.append([{"start": a, "end": b} for a, b in gone])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sizes, pa.int64()), pa.array(removed, shape), pa.array(kept, pa.binary())], ["id", "n_bytes", "spans", "kept"])

    result = texts.join(spans, "doc", "left").mapInArrow(cut, "id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
    return result.withColumnRenamed("id", id_col)


def _packed(batch: pa.RecordBatch, most: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts of a batch that are no whole copies, about ``most`` bytes at a time:
    (document, offset, bytes, ends)."""
    doc, offset = batch["doc"].to_numpy(), batch["offset"].to_numpy()
    held, size = [], 0
    for k, (copy, text) in enumerate(zip(batch["copy"], batch["text"], strict=True)):
        if not copy.as_py() and text.as_buffer():
            held.append((k, text.as_buffer()))
            size += held[-1][1].size
        if held and (size >= most or k == batch.num_rows - 1):
            rows = [k for k, _ in held]
            ends = np.cumsum([b.size for _, b in held])
            yield doc[rows], offset[rows], np.frombuffer(b"".join(b for _, b in held), np.uint8), ends
            held, size = [], 0
    if held:
        rows = [k for k, _ in held]
        yield doc[rows], offset[rows], np.frombuffer(b"".join(b for _, b in held), np.uint8), np.cumsum([b.size for _, b in held])


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of about ``CHUNK`` rows of a sorted stream, no key in two of them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for k in range(0, batch.num_rows, CHUNK):
            held.append(batch.slice(k, CHUNK))
            table = pa.Table.from_batches(held)
            keys = table["key"].to_numpy()
            split = int(np.searchsorted(keys, keys[-1]))
            if split >= CHUNK:
                yield table.slice(0, split)
                held = table.slice(split).to_batches()
    if held and (table := pa.Table.from_batches(held)).num_rows:
        yield table
