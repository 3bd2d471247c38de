"""Column -> Column building blocks, all built-in Spark expressions."""

from tickerlake.functions.parsing import (
    absolute_link,
    day_key,
    iso_week_year,
    parse_day,
    parse_instant,
    parse_price,
    parse_volume,
    url_origin,
    week_keys,
)
from tickerlake.functions.payload import (
    classify_body,
    decode_payload,
    distinct_key_count,
    last_wins_entries,
    landing_symbol,
)

__all__ = [
    "absolute_link", "day_key", "iso_week_year", "parse_day", "parse_instant",
    "parse_price", "parse_volume", "url_origin", "week_keys", "classify_body",
    "decode_payload", "distinct_key_count", "last_wins_entries",
    "landing_symbol",
]
