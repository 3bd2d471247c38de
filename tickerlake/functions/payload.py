"""Quote API bodies: classification and decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerlake.schemas import QUOTE_BARS, QUOTE_PAYLOAD

SERIES = "Time Series (Daily)"
META = "Meta Data"
ERROR = "Error Message"

# Labels a response can get; landing and monitoring act on them.
STATUSES = ("invalid", "error", "empty", "no_series", "ok")
LANDED_STATUSES = ("ok", "no_series")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a Column -> Column).

    Filters, generators and lambdas do not share common subexpressions, so an
    expensive parse used several times would run several times per row.
    Binding it as a lambda variable makes it run exactly once.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def status_from_keys(keys: Column) -> Column:
    """Status of a body from its top-level keys (NULL keys: not an object)."""
    return (
        F.when(keys.isNull(), F.lit("invalid"))
        .when(F.array_contains(keys, ERROR), F.lit("error"))
        .when(F.size(keys) == 0, F.lit("empty"))
        .when(~F.array_contains(keys, SERIES), F.lit("no_series"))
        .otherwise(F.lit("ok"))
    )


def is_json(text) -> Column:
    """Whether the text is exactly one valid JSON value (NULL: no).

    Set in front of a further element, its own hash, anything but one value gives
    an array of another size or end: text behind the value, two values, nothing at
    all, or a text that closes the array itself.  Repeated keys are valid.
    """
    digest = F.xxhash64(_col(text)).cast("string")
    values = F.from_json(F.concat(F.lit("["), _col(text), F.lit(","), digest, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    return F.coalesce(let(values, lambda v: (F.size(v) == 2) & (F.get(v, F.lit(1)) == digest)), F.lit(False))


def is_object(text) -> Column:
    """Whether the text is exactly one valid JSON object (NULL: no).

    Works as ``is_json`` does, but skips what the object holds instead of copying it.
    """
    digest = F.xxhash64(_col(text)).cast("string")
    values = F.from_json(F.concat(F.lit("["), _col(text), F.lit(',{"":"'), digest, F.lit('"}]')), "array<struct<``:string>>", {"allowSingleQuotes": "false"})
    both = let(values, lambda v: (F.size(v) == 2) & F.get(v, F.lit(0)).isNotNull() & (F.get(v, F.lit(1)).getField("") == digest))
    return F.coalesce(both, F.lit(False))


def object_keys(text) -> Column:
    """Top-level keys of a valid JSON object, else NULL."""
    return F.when(is_object(text), F.json_object_keys(_col(text)))


def classify_body(body) -> Column:
    """Label a body invalid, error, empty, no_series or ok.

    The first matching rule wins and only key presence is tested:
    not an object (or NULL) -> invalid; has 'Error Message' -> error;
    no keys -> empty; no series key -> no_series; else ok.  The body is
    scanned once for its top-level keys, without building the series.
    """
    return let(object_keys(body), status_from_keys)


def invalid_detail(body) -> Column:
    """Why a body is invalid: null_body, not_json or not_object."""
    body = _col(body)
    return (
        F.when(body.isNull(), F.lit("null_body"))
        .when(~is_json(body), F.lit("not_json"))
        .otherwise(F.lit("not_object"))
    )


def decode_payload(body) -> Column:
    """Decode a body with the declared map schema (NULL fields if unreadable)."""
    return F.from_json(_col(body), QUOTE_PAYLOAD, {"mode": "PERMISSIVE"})


def decode_bars(body) -> Column:
    """Metadata and series of a body, each bar decoded to its fields in the same pass.

    ``_corrupt_record`` is set when anything, such as a bar that is no object, doesn't fit;
    then the other fields can't be relied on and ``decode_payload`` has to tell.
    """
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record", "allowNonNumericNumbers": "false"}
    return F.from_json(_col(body), QUOTE_BARS, options)


def decode_bar(text: Column) -> Column:
    """Fields of one bar; NULL for JSON null, no fields when it is no object."""
    fields = F.from_json(text, "map<string,string>")
    return F.when(text.isNotNull(), F.coalesce(fields, F.create_map().cast("map<string,string>")))


def last_wins_entries(m) -> Column:
    """Entries of a map as array<struct<key, value>>, a repeated key kept once.

    JSON objects may repeat a key; the decoder keeps every copy, while a JSON
    reader keeps the last.  Bodies without repeats (the common case) skip the
    sort; otherwise keys are sorted with their position and only the last
    position of each key survives.  Cost is O(n log n) per body, no shuffle.
    """
    def dedup(entries: Column) -> Column:
        order = F.array_sort(
            F.transform(entries, lambda e, i: F.struct(e["key"].alias("k"), i.alias("i")))
        )

        def keep_last(o: Column) -> Column:
            kept = F.filter(
                o, lambda s, j: (j == F.size(o) - 1) | (F.get(o, j + 1)["k"] != s["k"])
            )
            return F.transform(
                kept,
                lambda s: F.struct(
                    s["k"].alias("key"), F.element_at(entries, s["i"] + 1)["value"].alias("value")
                ),
            )

        return let(order, keep_last)

    def pick(entries: Column) -> Column:
        keys = F.transform(entries, lambda e: e["key"])
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(dedup(entries))

    return let(F.map_entries(_col(m)), pick)


def distinct_key_count(m) -> Column:
    """Number of distinct keys of a map, NULL when the map is NULL."""
    m = _col(m)
    return F.when(m.isNotNull(), F.size(F.array_distinct(F.map_keys(m))))


def null_value_count(entries) -> Column:
    """How many (deduplicated) entries hold a NULL value."""
    entries = _col(entries)
    return F.when(entries.isNotNull(), F.size(F.filter(entries, lambda e: e["value"].isNull())))


def landing_symbol(symbol) -> Column:
    """Normal form of a requested symbol: trimmed and upper case."""
    return F.upper(F.trim(_col(symbol)))
