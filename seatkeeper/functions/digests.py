"""Content digests for change detection, independent of file layout."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def content_digest(*columns: str) -> Column:
    """Aggregate the given columns into a short hex digest that is independent of row order."""
    row_hash = F.xxhash64(F.struct(*columns).cast("string")).cast("decimal(38, 0)")
    return F.lower(F.hex(F.xxhash64(F.count("*"), F.sum(row_hash))))
