"""Ordering primitives that stay distributed at any scale.

``with_global_position`` numbers rows 1..n in a total order without a
single-partition window: rows are range-partitioned and sorted, the sorted
frame is checkpointed so its partition boundaries are fixed, and each row's
position is its partition's offset plus its index inside the partition.
``latest_of_earlier_rows`` looks back over a key's rows in the same way, with
each partition's last value carried into the next. The only data gathered in
one place is one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

# Bits Spark reserves for the row index inside monotonically_increasing_id.
_ROW_BITS = 33


def _sorted_ranges(df: DataFrame, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """The rows in ``order``, in range partitions whose numbers are the column ``_range``.

    A reliable checkpoint pins the sampled range boundaries, so everything
    that is later read from the frame sees the same partitions.
    """
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    return ranged.sortWithinPartitions(*order).checkpoint(eager=True).withColumn("_range", F.spark_partition_id())


def latest_of_earlier_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str, name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: the largest ``value`` among the earlier rows of the same keys in ``order``.

    Rows are cut into ranges of about equal row counts, so one key with a
    large share of all rows is spread over many tasks, however close together
    its rows lie. Each range passes on its last key with that key's largest
    value; only the first key of a later range can continue it. NULL values
    are passed over, and rows with a NULL key get only values of their range.
    """
    ranges = _sorted_ranges(df, [*[F.col(key) for key in keys], *order], partitions)
    inside = Window.partitionBy("_range", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # The largest (keys, value) of all earlier ranges is their last key and its largest value.
    ends = ranges.groupBy("_range").agg(F.max(F.struct(*keys, F.col(value).alias("_value"))).alias("_end"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("_range", F.max("_end").over(before).alias("_carried"))
    same_key = F.lit(True)
    for key in keys:
        same_key = same_key & (F.col(key) == F.col("_carried")[key])
    found = F.greatest(F.max(value).over(inside), F.when(same_key, F.col("_carried")["_value"]))
    return ranges.join(F.broadcast(carried), "_range").withColumn(name, found).drop("_range", "_carried")


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "position", start: int = 1, partitions: int | None = None) -> DataFrame:
    """Add ``name``: each row's position in ``order``, counting from ``start``.

    ``order`` must be a total order (end it with a unique column) for the
    result not to depend on partitioning.
    """
    indexed = _sorted_ranges(df, order, partitions).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_range").cast("long"), _ROW_BITS)
    )
    counts = indexed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_range", "_offset")
    # One row per partition: a size bound that does not grow with the data.
    return (
        indexed.join(F.broadcast(offsets), "_range")
        .withColumn(name, (F.col("_offset") + F.col("_local") + F.lit(start)).cast("long"))
        .drop("_range", "_local", "_offset")
    )


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` has at most ``max_rows`` rows.

    Beyond the bound the frame is returned unhinted, and the planner picks a
    shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
