"""Order-dependent operations that never move a whole table or key into a single task.

A window partitioned by a key sorts all rows for that key in one task, and an unpartitioned window
does so for the whole table. Instead, rows are range-partitioned, sorted and split into slices of
bounded size. Slices are processed independently, and adjacent slices exchange only summaries.
"""

from collections.abc import Sequence
from itertools import accumulate
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatkeeper import session

POSITION = "_position"
SLICE = "_slice"
SLICE_ROWS = 1 << 18

# monotonically_increasing_id() stores the row number in these low bits and the partition ID above.
_ROW_BITS = 33

# Model training makes many passes, so tasks with fewer rows than this would be mostly overhead.
_MIN_ROWS_PER_TASK = 2_000


def sort_into_slices(
    df: DataFrame,
    order_by: Sequence[Column | str],
    rows_per_slice: int = SLICE_ROWS,
    row_count: int | None = None,
) -> DataFrame:
    """Sort rows and add ``POSITION`` and ``SLICE``, both monotonically increasing with gaps.

    A slice contains at most ``rows_per_slice`` consecutive rows. ``order_by`` should end with a
    unique column so that ties can be spread across partitions. The result is checkpointed, so every
    consumer sees the same slices, even after executor loss. Slices never cross partition
    boundaries; if ``row_count`` is given, only as many partitions are used as the slices need.
    """
    partition_args = (
        []
        if row_count is None
        else [_choose_num_partitions(df, row_count, rows_per_slice)]
    )
    sorted_df = df.repartitionByRange(*partition_args, *order_by).sortWithinPartitions(
        *order_by
    )
    indexed_df = session.checkpoint(
        sorted_df.withColumn(POSITION, F.monotonically_increasing_id())
    )
    return indexed_df.withColumn(
        SLICE, F.call_function("div", F.col(POSITION), F.lit(rows_per_slice))
    )


def assign_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> tuple[DataFrame, int]:
    """Sort rows and number them consecutively from 1. Return the DataFrame and its row count.

    Only one count per partition is collected to the driver.
    """
    indexed_df = sort_into_slices(df, order_by, 1 << _ROW_BITS)
    sizes = dict(indexed_df.groupBy(SLICE).count().collect())
    partitions = range(max(sizes, default=0) + 1)
    *offsets, total = accumulate(
        (sizes.get(partition, 0) for partition in partitions), initial=0
    )
    partition_offset = F.lit(offsets)[F.col(SLICE).cast("int")]
    row_number = partition_offset + F.col(POSITION) % (1 << _ROW_BITS) + 1
    return indexed_df.withColumn(output_col, row_number).drop(POSITION, SLICE), total


def repartition_deterministically(df: DataFrame, key: str) -> DataFrame:
    """Repartition, sort and checkpoint rows so that their layout depends only on a unique key.

    ML estimators sample by row position, so this makes runs with the same seed reproducible on any
    cluster. Partition count and size both grow with the square root of the row count.
    """
    df = session.checkpoint(df)
    num_partitions = 1 + isqrt(df.count() // _MIN_ROWS_PER_TASK)
    return session.checkpoint(
        df.repartition(num_partitions, key).sortWithinPartitions(key)
    )


def next_non_null(column: str) -> Column:
    """Return a window expression for the next non-null value after the current row.

    ``first`` over an unbounded following frame would rescan the partition for every row.
    """
    return F.expr(f"lead({column}) IGNORE NULLS")


def _choose_num_partitions(
    df: DataFrame, row_count: int, rows_per_partition: int
) -> int:
    max_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(max_partitions, 1 + row_count // rows_per_partition)
