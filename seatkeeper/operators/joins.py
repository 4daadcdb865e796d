"""Join helpers that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, using null-safe equality.

    Null-safe equality also keeps a hot key splittable. Adaptive query execution splits a skewed
    partition only if both sides come directly from a shuffle. Under plain equality, a lookup table
    that was just grouped by the key does not, because Spark reuses its partitioning. Spark decides
    from the lookup table's size whether to broadcast it instead.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key occurs in ``right``."""
    return lookup_join(left, right.select(*keys).distinct(), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key does not occur in ``right``."""
    return lookup_join(left, right.select(*keys).distinct(), keys, "left_anti")


def replace_groups(
    stored: DataFrame, fresh: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``fresh`` into ``stored``, replacing all stored rows for each matching key."""
    return anti_join(stored, fresh, keys).unionByName(fresh)
