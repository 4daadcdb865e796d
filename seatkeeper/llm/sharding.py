"""Deterministically shuffle a table into shards using a Feistel permutation of its row numbers.

The permutation is stateless and invertible, so both a row's destination and the row in a given
slot can be computed from the seed and the row count alone.
"""

from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatkeeper.llm.columns import let, row_struct
from seatkeeper.operators.ordering import assign_row_numbers

_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random permutation of the indices from 0 to ``size`` - 1, as column expressions.

    An index is split into two digits in base ``ceil(sqrt(size))``. The Feistel network permutes
    all ``base ** 2`` values and is reapplied to out-of-range results (cycle walking).
    """

    size: int
    seed: int = 0

    def forward(self, index: Column) -> Column:
        """Return the permuted position of an index."""
        return self._walk(index, inverse=False)

    def backward(self, position: Column) -> Column:
        """Return the original index for a permuted position."""
        return self._walk(position, inverse=True)

    @property
    def _base(self) -> int:
        return isqrt(max(self.size - 1, 0)) + 1

    def _walk(self, index: Column, inverse: bool) -> Column:
        def advance(acc: Column, _: Column) -> Column:
            return F.when(acc < self.size, acc).otherwise(self._network(acc, inverse))

        def cycle_walk(start: Column) -> Column:
            # A cycle visits each out-of-range value at most once, which bounds the step count.
            steps = F.array_repeat(start, self._base**2 - self.size)
            return F.when(start < self.size, start).otherwise(
                F.aggregate(steps, start, advance)
            )

        return let(self._network(index.cast("long"), inverse), cycle_walk)

    def _network(self, index: Column, inverse: bool) -> Column:
        base = F.lit(self._base).cast("long")

        def apply_round(value: Column, key: Column) -> Column:
            high = F.call_function("div", value, base)
            low = value % base
            round_hash = F.pmod(
                F.xxhash64(F.lit(self.seed), key, high if inverse else low), base
            )
            if inverse:
                return F.pmod(low - round_hash, base) * base + high
            return low * base + (high + round_hash) % base

        round_keys = sorted(range(_FEISTEL_ROUNDS), reverse=inverse)
        return F.aggregate(F.lit(round_keys), index, apply_round)


def assign_shards(
    df: DataFrame, num_shards: int, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Add or replace the zero-based ``shard`` and ``slot`` (position within the shard) columns.

    Shard sizes differ by at most one row, and slots are contiguous. Rows are numbered by ``key``,
    nulls first, then by content hash, so the result depends only on the data and the seed.
    Duplicate rows each get their own slot.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    content_hash = F.xxhash64(F.col("row").cast("string"))
    numbered_df, row_count = assign_row_numbers(
        df.select(row_struct()), [F.col("row")[key], content_hash], "number"
    )
    position = Permutation(row_count, seed).forward(F.col("number") - 1)
    sharded_row = (
        F.col("row")
        .withField("shard", (F.col("place") % num_shards).cast("int"))
        .withField("slot", F.call_function("div", F.col("place"), F.lit(num_shards)))
    )
    return (
        numbered_df.withColumn("place", position)
        .select(sharded_row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with file names sorting in slot order.

    Multiple tasks write each shard, so the number of shards does not limit parallelism.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
