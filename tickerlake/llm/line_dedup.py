"""Lines that many documents share, dropped from all documents but one.

Only hashes of the lines travel.  They are dealt out in ranges and sorted by
document and position, so one pass over a range sees all documents of a line in order and
lets the first one keep it.  A very common line spans several ranges; what each range
can't decide alone is a few documents at its edges, settled afterwards from one count
for each edge.  The result is a compressed bitmap for each document that loses lines.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.session import checkpoint_dir

WHITE = " \t\n\v\f\r"
#: Texts split into lines at once.
TEXTS = 512


def line_keys(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Text number and key of every line: stripped, with A-Z in lower case."""
    lines = pc.split_pattern(texts, "\n")
    return pc.list_parent_indices(lines).to_numpy(), pc.ascii_lower(pc.ascii_trim(lines.flatten(), characters=WHITE))


def hash_lines(docs: DataFrame, least_chars: int) -> DataFrame:
    """128-bit hash ``a``, ``b`` of each line's key, with ``doc``, ``version`` and ``pos``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for large in batches:
            for batch in (large.slice(k, TEXTS) for k in range(0, large.num_rows, TEXTS)):
                text, keys = line_keys(batch["text"])
                first = np.searchsorted(text, np.arange(batch.num_rows))
                long = np.flatnonzero(pc.greater_equal(pc.utf8_length(keys), least_chars).to_numpy(zero_copy_only=False))
                hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys.take(pa.array(long)).to_pylist())), np.int64).reshape(-1, 2)
                rows = batch.select(["doc", "version"]).take(pa.array(text[long]))
                yield pa.RecordBatch.from_arrays([pa.array(hashes[:, 0]), pa.array(hashes[:, 1]), *rows.columns, pa.array(long - first[text[long]])], ["a", "b", "doc", "version", "pos"])

    return docs.where("text is not null").mapInArrow(run, f"a long, b long, doc {dict(docs.dtypes)['doc']}, version long, pos long")


def mark_repeats(lines: DataFrame, least_docs: int) -> DataFrame:
    """Lines to drop, from ranges sorted by hash and falling document.

    Lines have ``pos``; their ``a`` and ``b`` are set where the range alone can't tell
    whether they go.  For the first and last key of a range, which others may
    share, one more row counts its ``docs`` there; ``doc`` is the first of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def lines(rows: pa.RecordBatch, chosen: np.ndarray, decided: bool) -> pa.RecordBatch:
            rows = rows.filter(pa.array(chosen))
            none = pa.nulls(len(rows), pa.int64())
            return pa.RecordBatch.from_arrays([none, none, *rows.columns[2:], none] if decided else [*rows.columns, none], names)

        def count(first: pa.RecordBatch, docs: int) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([*first.columns[:4], pa.nulls(1, pa.int64()), pa.array([docs])], names)

        names = ["a", "b", "doc", "version", "pos", "docs"]
        # Of the last key: rows to see again with the next batch, how many of them are
        # settled, documents before them, documents in all, and its first row.
        held, settled, before, total, first = None, 0, 0, 0, None
        opening = True
        for rows in batches:
            if not rows.num_rows:
                continue
            if held is not None:
                rows = pa.Table.from_batches([held, rows]).combine_chunks().to_batches()[0]
            a, b = rows["a"].to_numpy(), rows["b"].to_numpy()
            doc = rows["doc"].dictionary_encode(null_encoding="encode").indices.to_numpy()
            new = np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))
            starts, key = np.flatnonzero(new), np.cumsum(new) - 1
            upto = np.cumsum(new | np.append(True, doc[1:] != doc[:-1]))
            upto = upto - upto[starts][key] + 1 + np.where(key == 0, before, 0)
            docs = upto[np.append(starts[1:], len(key)) - 1]
            common, fresh = docs[key] >= least_docs, np.arange(len(key)) >= settled
            yield lines(rows, common & (upto > 1) & fresh, True)
            if first is None:
                first = rows.slice(0, 1)
            if opening:
                yield lines(rows, (key == 0) & (common & (upto == 1) | ~common & (key[-1] > 0)) & fresh, False)
            if key[-1] > 0:
                if opening:
                    yield count(first, int(docs[0]))
                opening, first = False, rows.slice(starts[-1], 1)
            total = int(docs[-1])
            held, settled, before = (rows.slice(len(key) - 1), 1, total - 1) if common[-1] else (rows.slice(starts[-1]), 0, 0)
        if held is not None:
            if not settled:
                yield lines(held, np.full(len(held), True), False)
            yield count(first, total)

    return lines.mapInArrow(run, f"a long, b long, doc {dict(lines.dtypes)['doc']}, version long, pos long, docs long")


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = 40, least_docs: int = 5) -> DataFrame:
    """``doc``, ``version``, ``n_dropped`` and ``keep`` for each text that loses lines.

    Lines are equal if they are after stripping white space at both ends and
    lower-casing A-Z.  Those of ``least_chars`` code points or more that occur in
    ``least_docs`` documents or more stay only in the document with the largest id.
    ``keep`` is a compressed bitmap with a 0 for each line to drop; lines after
    its end stay.  ``version`` is a hash of the text, which tells apart texts
    that share an id; they count as one document.  So do all rows without an id,
    as the smallest.  Repeated rows change nothing, and NULL texts have no line to drop.
    """
    checkpoint_dir(docs.sparkSession)
    lines = hash_lines(_versions(docs, id_col, text_col), least_chars)
    ranged = lines.repartitionByRange("a", "b", F.desc("doc")).sortWithinPartitions("a", "b", F.desc("doc"), "version", "pos")
    marked = mark_repeats(ranged, least_docs).checkpoint()
    # Two rows for each range at most.
    edges = marked.where("docs is not null").groupBy("a", "b").agg(F.sum("docs").alias("n"), F.max("doc").alias("keeper")).where(F.col("n") >= least_docs)
    opened = marked.where("a is not null and pos is not null").join(F.broadcast(edges), ["a", "b"]).where(~F.col("doc").eqNullSafe(F.col("keeper")))
    drops = marked.where("a is null").select("doc", "version", "pos").union(opened.select("doc", "version", "pos"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps, counts = [], []
            for places in batch["places"]:
                at = np.unique(places.values.to_numpy())
                keep = np.ones(at[-1] // 8 * 8 + 8, bool)
                keep[at] = False
                maps.append(zlib.compress(np.packbits(keep).tobytes()))
                counts.append(len(at))
            yield pa.RecordBatch.from_arrays([batch["doc"], batch["version"], pa.array(counts, pa.int64()), pa.array(maps, pa.binary())], ["doc", "version", "n_dropped", "keep"])

    gathered = drops.groupBy("doc", "version").agg(F.collect_list("pos").alias("places"))
    return gathered.mapInArrow(run, f"doc {dict(docs.dtypes)[id_col]}, version long, n_dropped long, keep binary")


def drop_lines(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_lines`` before dropping, ``n_dropped`` and the ``text`` left, for every row.

    ``bitmaps`` comes from ``keep_bitmaps``.  A NULL text counts as empty, which is one empty line.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch["text"], "")
            kept = texts.to_pylist()
            for k in np.flatnonzero(batch["keep"].is_valid().to_numpy(zero_copy_only=False)):
                lines = kept[k].split("\n")
                bits = np.unpackbits(np.frombuffer(zlib.decompress(batch["keep"][k].as_py()), np.uint8)).astype(bool)[: len(lines)]
                kept[k] = "\n".join([lines[i] for i in np.flatnonzero(np.append(bits, np.full(len(lines) - len(bits), True)))])
            n_lines = pc.add(pc.count_substring(texts, "\n"), 1).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc"], n_lines, pc.fill_null(batch["n_dropped"], 0), pa.array(kept, pa.string())], ["doc", "n_lines", "n_dropped", "text"])

    own = _versions(docs, id_col, text_col)
    found = bitmaps.toDF("d", "v", "n_dropped", "keep")
    joined = own.join(found, F.col("doc").eqNullSafe(F.col("d")) & (F.col("version") == F.col("v")), "left").select("doc", "text", "n_dropped", "keep")
    return joined.mapInArrow(run, f"doc {dict(own.dtypes)['doc']}, n_lines long, n_dropped long, text string").withColumnRenamed("doc", id_col)


def _versions(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))
