"""The previous row of each row within a group, skew-safe.

A window partitioned by the group would send a hot group (say, one listing
page holding a third of all crawls) to a single task.  Here rows are
range-partitioned on (group, order) so a hot group spans many tasks; each
task sorts its slice and shifts it (one vectorised Arrow pass), and the
first row of each slice takes the last row of the nearest non-empty
earlier slice from a table holding one row per slice, whose size is
bounded by the number of partitions, not by the data.
"""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.operators import arrow_shift
from tickerlake.session import checkpoint_dir

cloudpickle.register_pickle_by_value(arrow_shift)


def previous_in_group(df: DataFrame, group: str, order: list[str], carry: list[str],
                      partitions: int | None = None) -> DataFrame:
    """Add ``prev_<c>`` for every ``c`` in ``carry``: the value in the row
    before, in ``order`` within the same ``group``; NULL for a group's first
    row.  ``order`` must break ties, so the result is unique."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [group, *order]
    carried = list(dict.fromkeys([group, *carry]))
    # Range bounds come from a sample, which would run the input a second time.
    checkpoint_dir(spark)
    ranged = df.checkpoint().repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    extra = [T.StructField(f"prev_{c}", df.schema[c].dataType) for c in carried] + [
        T.StructField("_slice", T.IntegerType()),
        T.StructField("_first", T.BooleanType()),
        T.StructField("_last", T.BooleanType()),
    ]
    out_schema = T.StructType(df.schema.fields + extra)
    shifted = ranged.mapInArrow(partial(arrow_shift.shift_batches, carry=carried), out_schema)
    # Both branches below must see the same slices.
    shifted = shifted.checkpoint()

    # Last row of each non-empty slice, and for each slice the last row of
    # the nearest earlier non-empty slice: at most one row per partition.
    lasts = shifted.where("_last").select("_slice", *[F.col(c).alias(f"b_{c}") for c in carried])
    w = Window.orderBy("_slice")
    boundary = lasts.select(
        "_slice", *[F.lag(f"b_{c}").over(w).alias(f"b_{c}") for c in carried]
    )
    fixed = shifted.join(F.broadcast(boundary), "_slice", "left")
    same_group_in_slice = F.col(f"prev_{group}").eqNullSafe(F.col(group))
    same_group_across = F.col(f"b_{group}").eqNullSafe(F.col(group))
    prev_cols = []
    for c in carried:
        if c == group:
            continue
        prev_cols.append(
            F.when(F.col("_first"), F.when(same_group_across, F.col(f"b_{c}")))
            .otherwise(F.when(same_group_in_slice, F.col(f"prev_{c}")))
            .alias(f"prev_{c}")
        )
    return fixed.select(*df.columns, *prev_cols)
