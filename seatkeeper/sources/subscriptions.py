"""Readers for per-subscription licence listings."""

from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seatkeeper.sources import schemas
from seatkeeper.sources.tables import InputError, schema_problems

_LISTING_SCHEMA = f"row_order bigint, {schemas.LICENSE_RECORD}"


def parse_subscriptions(text: str | None) -> list[str]:
    """Parse a comma-separated list into trimmed, non-empty, unique names, preserving order."""
    names = list(dict.fromkeys(filter(None, map(str.strip, (text or "").split(",")))))
    if not names:
        raise ValueError("name at least one subscription")
    return names


def read_listings(
    spark: SparkSession, listings_dir: str, subscription_names: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Read each subscription's Parquet listing from ``<listings_dir>/<name>``, in order.

    Returns the resulting ``user_licenses`` and ``subscriptions`` tables. A listing that cannot be
    opened or fails schema validation is recorded in ``list_error`` instead of failing the job.
    """
    listing_dfs = [spark.createDataFrame([], schemas.INPUTS["user_licenses"])]
    subscription_rows = []
    for source_order, name in enumerate(subscription_names):
        source_columns = {
            "source_order": F.lit(source_order),
            "parent_resource": F.lit(name),
        }
        list_error = None
        try:
            listing_dfs.append(
                _read_listing(spark, f"{listings_dir}/{name}").withColumns(
                    source_columns
                )
            )
        except (PySparkException, Py4JJavaError, InputError) as error:
            list_error = f"{name}: {str(error).splitlines()[0]}"
        subscription_rows.append((name, source_order, list_error, None))
    return (
        reduce(DataFrame.unionByName, listing_dfs),
        spark.createDataFrame(subscription_rows, schemas.INPUTS["subscriptions"]),
    )


def _read_listing(spark: SparkSession, path: str) -> DataFrame:
    expected_schema = StructType.fromDDL(_LISTING_SCHEMA)
    listing_df = spark.read.parquet(path)
    if errors := list(schema_problems(expected_schema, listing_df.schema)):
        raise InputError("; ".join(errors))
    return listing_df.select(*expected_schema.names)
