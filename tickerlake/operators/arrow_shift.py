"""Per-partition shift of sorted rows (runs inside Spark tasks).

Standard library and pyarrow only, so Spark can ship this module to
Python workers by value.
"""

from __future__ import annotations


def shift_batches(batches, carry: list[str]):
    """mapInArrow body over one partition whose rows are sorted.

    For every row it adds ``prev_<c>`` holding column ``c`` of the row before
    it in the partition (NULL for the partition's first row), the partition
    id as ``_slice``, and flags ``_first`` / ``_last`` for the partition's
    first and last row.  Only the boundary rows need the neighbouring
    partition, which the caller resolves from one row per partition.
    """
    import pyarrow as pa
    from pyspark import TaskContext

    slice_id = TaskContext.get().partitionId()
    previous = None  # the last row of the previous batch, as one-row arrays
    pending = None   # the last batch, held back until we know it is the last

    def extend(batch, before, first_row_is_first):
        n = batch.num_rows
        cols = {name: batch.column(name) for name in batch.schema.names}
        for c in carry:
            col = cols[c]
            head = before[c] if before is not None else pa.nulls(1, col.type)
            cols[f"prev_{c}"] = pa.concat_arrays([head, col.slice(0, n - 1)]) if n else col
        cols["_slice"] = pa.array([slice_id] * n, pa.int32())
        cols["_first"] = pa.array([first_row_is_first and i == 0 for i in range(n)], pa.bool_())
        return cols

    first = True
    for batch in batches:
        if batch.num_rows == 0:
            continue
        if pending is not None:
            cols = pending
            cols["_last"] = pa.array([False] * len(cols["_slice"]), pa.bool_())
            yield pa.RecordBatch.from_pydict(cols)
        pending = extend(batch, previous, first)
        first = False
        previous = {c: batch.column(c).slice(batch.num_rows - 1, 1) for c in carry}
    if pending is not None:
        n = len(pending["_slice"])
        pending["_last"] = pa.array([i == n - 1 for i in range(n)], pa.bool_())
        yield pa.RecordBatch.from_pydict(pending)
