"""Strict JSON parsing built on Spark's variant type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Group 1 skips strings and punctuation up to the next number, which is group 2.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'

# ``try_parse_json`` rejects strings longer than this; the ``from_json`` limit is configurable.
_PARSER_LIMIT = 20_000_000
_JSON_PARSER_OPTIONS = {
    "maxStringLen": str(2**31 - 1),
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def with_json(
    df: DataFrame, col_name: str, text: Column, path: str, data_type: str
) -> DataFrame:
    """Add the value at a JSON path as ``data_type``; null unless ``text`` is exactly one JSON value.

    Spark's parsers ignore trailing content after the first value. To detect it, wrap the text in
    an array followed by its own hash as a sentinel, then check that the second element matches.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    is_valid = F.try_variant_get(col_name, "$[1]", "bigint") == sentinel
    value = F.try_variant_get(col_name, path.replace("$", "$[0]", 1), data_type)
    return df.withColumn(col_name, _parse_variant(wrapped, text)).withColumn(
        col_name, F.when(is_valid, value)
    )


def with_json_scalar(
    df: DataFrame, col_name: str, text: Column, path: str
) -> DataFrame:
    """Add the scalar at a JSON path, unescaping strings and keeping numbers and booleans verbatim.

    The result is null for invalid JSON, missing values, JSON nulls, objects and arrays.
    """
    # Parsing normalises 1.50 to 1.5, so the few documents with a number at the path are
    # reparsed with their numbers quoted.
    quoted_variant = _parse_variant(
        F.regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"'), text
    )
    value_type = F.col("_kind")
    scalar = F.when(
        value_type.isin("STRING", "BOOLEAN"), F.col(col_name).cast("string")
    ).when(
        value_type.rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        F.try_variant_get(quoted_variant, path, "string"),
    )
    return (
        with_json(df, col_name, text, path, "variant")
        .withColumn("_kind", F.schema_of_variant(col_name))
        .withColumn(col_name, scalar)
        .drop("_kind")
    )


def _parse_variant(document: Column, source_text: Column) -> Column:
    """Parse JSON into a variant, or null if invalid. The ``source_text`` size selects the parser."""
    wrapped = F.concat(F.lit("["), document, F.lit("]"))
    fallback = F.get(F.from_json(wrapped, "array<variant>", _JSON_PARSER_OPTIONS), 0)
    exceeds_limit = F.octet_length(source_text) > _PARSER_LIMIT
    return F.when(exceeds_limit, fallback).otherwise(F.try_parse_json(document))
