"""Resolve licence configurations to product names."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatkeeper.functions.text import (
    is_non_empty,
    last_path_segment,
    strip,
    tidy_identifier,
)


@dataclass(frozen=True)
class ProductCatalog:
    """The ``license_configs`` and ``product_names`` lookup tables, and a default product name."""

    configs: DataFrame
    names: DataFrame
    default: str

    def resolve(self, df: DataFrame) -> DataFrame:
        """Add ``license_type``, the product name for each ``license_config``, and ``resolved_by``.

        Rules in order of precedence: the name of the configuration's ``tier``; the ``default`` if
        its last path segment is empty; that segment looked up as a ``sku`` alias; the ``segment``
        itself, formatted for display.
        """
        tier_names = (
            self.configs.filter(is_non_empty(F.col("license_config")))
            .join(self._names_of("tier", "subscription_tier"), "subscription_tier")
            .select("license_config", "_tier_name")
        )
        segment = last_path_segment(F.col("license_config"))
        rule = (
            F.when(F.col("_tier_name").isNotNull(), "tier")
            .when(~is_non_empty(segment), "default")
            .when(F.col("_sku_name").isNotNull(), "sku")
            .otherwise("segment")
        )
        default_name = F.when(~is_non_empty(segment), self.default)
        product_name = F.coalesce(
            "_tier_name", default_name, "_sku_name", tidy_identifier(segment)
        )
        return (
            df.withColumn("_sku", strip(F.lower(segment)))
            .join(tier_names, "license_config", "left")
            .join(self._names_of("sku", "_sku"), "_sku", "left")
            .select(
                *df.columns,
                product_name.alias("license_type"),
                rule.alias("resolved_by"),
            )
        )

    def _names_of(self, kind: str, join_key: str) -> DataFrame:
        return self.names.filter(F.col("key_kind") == kind).select(
            F.col("lookup_key").alias(join_key),
            F.col("display_name").alias(f"_{kind}_name"),
        )


def get_configs_in_use(licenses: DataFrame, products: ProductCatalog) -> DataFrame:
    """Return each configuration referenced by a licence, with its product and row count."""
    config_counts = (
        licenses.filter(is_non_empty(F.col("license_config")))
        .groupBy("license_config")
        .agg(F.count("*").alias("license_rows"))
    )
    return products.resolve(config_counts).select(
        "license_config", "license_type", "resolved_by", "license_rows"
    )
