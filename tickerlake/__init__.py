"""tickerlake: a Spark-native market-data lake.

Quote API responses and crawled news listing pages are landed in a bronze
layer, typed into silver tables and aggregated into gold reports (weekly
quote summaries and daily news counts), while a monitor records how many
rows each source serves.  Every step is a DataFrame -> DataFrame function;
reads and writes sit at the edges (``sources`` and ``sinks``), composed jobs
live in ``plans`` and incremental variants in ``streaming``.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
