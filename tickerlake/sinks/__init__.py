"""Writers of the lake: bronze landing, silver and gold tables, metrics."""

from tickerlake.sinks.lake import (
    append_volume_metrics,
    replace_collection,
    write_bronze_exports,
    write_bronze_news,
    write_bronze_quotes,
    write_gold,
    write_silver,
)

__all__ = [
    "append_volume_metrics", "write_bronze_exports",
    "write_bronze_news", "write_bronze_quotes", "write_gold", "write_silver",
]
