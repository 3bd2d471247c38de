"""Byte-level BPE encoding and decoding of whole texts.

Short texts are encoded in one call.  A long text is cut into leaves that are
encoded as separate rows, so one huge text occupies many tasks; neighbouring
halves are then concatenated up a tree.  At every join a window of tokens
around the cut is encoded again, growing until its outer tokens equal those
both halves already had.  A BPE token sequence is the encoding of its text
exactly when every adjacent pair of tokens is, so agreement on both sides
proves the joined sequence equal to encoding the whole text at once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Splits a text into the pieces that merges never cross.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Codec:
    """Encoder and decoder of one tokenizer file (tokenizers' JSON format)."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        to_byte = _byte_alphabet()
        ranks = {bytes(to_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self._encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._special = set(special)
        self.pieces = [b""] * (1 + max([*ranks.values(), *special.values()]))
        for piece, i in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
            self.pieces[i] = piece

    def encode(self, text: str) -> list[int]:
        return self._encoding.encode(text, allowed_special=self._special, disallowed_special=())

    def decode_bytes(self, ids) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids))

    def encode_tree(self, text: str, leaf: int) -> list[int]:
        """Encode by halves no longer than ``leaf`` characters."""
        if len(text) <= leaf:
            return self.encode(text)
        half = len(text) // 2
        return self.join(self.encode_tree(text[:half], leaf), self.encode_tree(text[half:], leaf))

    def join(self, left: list[int], right: list[int], window: int = 16) -> list[int]:
        """The encoding of two texts put together, from the encoding of each."""
        while True:
            i, j = max(0, len(left) - window), min(len(right), window)
            while i > 0 and self._inside_character(left[i]):
                i -= 1
            while j < len(right) and self._inside_character(right[j]):
                j += 1
            middle = self.encode(self.decode_bytes(left[i:] + right[:j]).decode())
            same = window // 2
            if (i == 0 or middle[:same] == left[i : i + same]) and (j == len(right) or middle[-same:] == right[j - same : j]):
                return left[:i] + middle + right[j:]
            window *= 2

    def _inside_character(self, token: int) -> bool:
        return self.pieces[token][0] & 0xC0 == 0x80


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary:
    itself where it is printable, else the next free one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(rest)}


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    return Codec(path)


def encode(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None, leaf_chars: int = 1 << 15
) -> DataFrame:
    """Token ids of every text: ``id_col`` and ``ids`` (array of int), one row per input row.

    A NULL or empty text has no tokens.  Repeated rows and NULL ids each keep
    their row; other columns of ``docs`` are ignored.  ``tokenizer`` is a file
    readable on every executor.  Texts over ``leaf_chars`` characters are
    encoded in leaves spread over tasks.
    """
    path, id_type = tokenizer or default_tokenizer(), docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(path)
        for batch in batches:
            for part in _slices(batch):
                # A short text can still be one piece without a split point,
                # on which a plain encoder takes quadratic time.
                ids = [bpe.encode_tree(t, 4096) if len(max(t.split(), key=len, default="")) > 4096 or len(t) > 4096 and t.isspace() else bpe.encode(t) for t in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(ids, pa.list_(pa.int32()))], ["id", "ids"])

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(path)
        for batch in batches:
            for part in _slices(batch):
                ids = [bpe.encode_tree(t, 4096) for t in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in ("id", "digest", "leaf")), pa.array(ids, pa.list_(pa.int32()))], ["id", "digest", "leaf", "ids"])

    def joined(group: pa.Table) -> pa.Table:
        bpe = codec(path)
        by_leaf = dict(zip(group["leaf"].to_pylist(), group["ids"].to_pylist(), strict=True))
        level = [by_leaf[k] for k in sorted(by_leaf)]
        while len(level) > 1:
            level = [bpe.join(*level[k : k + 2]) if k + 1 < len(level) else level[k] for k in range(0, len(level), 2)]
        copies = group["leaf"].to_pylist().count(0)
        return pa.table({"id": group["id"][:1].combine_chunks().take(pa.array([0] * copies)), "ids": pa.array(level * copies, pa.list_(pa.int32()))})

    long = F.length("text") > leaf_chars
    short = rows.where(~long).mapInArrow(whole, f"id {id_type}, ids array<int>")
    cut = F.transform(
        F.sequence(F.lit(0), F.floor((F.length("text") - 1) / leaf_chars).cast("int")),
        lambda k: F.substring(F.col("text"), k * leaf_chars + 1, F.lit(leaf_chars)),
    )
    # Equal rows share a key; the digest keeps apart different texts under one id.
    parts = rows.where(long).select("id", F.sha2("text", 256).alias("digest"), F.posexplode(cut).alias("leaf", "text"))
    tall = (
        parts.repartition("id", "digest", "leaf")
        .mapInArrow(leaves, f"id {id_type}, digest string, leaf int, ids array<int>")
        .groupBy("id", "digest")
        .applyInArrow(joined, f"id {id_type}, ids array<int>")
    )
    return short.unionByName(tall).withColumnRenamed("id", id_col)


def decode(tokens: DataFrame, id_col: str = "doc_id", ids_col: str = "ids", tokenizer: str | None = None) -> DataFrame:
    """Text of every row of token ids: ``id_col``, ``ids_col`` and ``text``.

    Special tokens are kept as their text; bytes that form no character become
    U+FFFD; NULL ids give an empty text.
    """
    path, kinds = tokenizer or default_tokenizer(), dict(tokens.dtypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(path)
        for batch in batches:
            for part in _slices(batch):
                texts = [bpe.decode_bytes(ids or ()).decode(errors="replace") for ids in part["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["id"], part["ids"], pa.array(texts, pa.string())], ["id", "ids", "text"])

    rows = tokens.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    return rows.mapInArrow(run, f"id {kinds[id_col]}, ids array<int>, text string").withColumnsRenamed({"id": id_col, "ids": ids_col})


def _slices(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Parts of a batch small enough that their Python objects stay few."""
    return (batch.slice(k, rows) for k in range(0, batch.num_rows, rows))
