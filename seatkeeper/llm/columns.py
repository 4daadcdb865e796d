"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(col_name), F.lit(""))


def text_bytes(col_name: str = "text") -> Column:
    """Cast a text column to the UTF-8 bytes that Python tasks expect, treating null as empty."""
    return text_or_empty(col_name).cast("binary").alias("text")


def words(text: Column) -> Column:
    """Split text into non-empty words on ASCII whitespace."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def dedup_key() -> Column:
    """Build a deduplication key that distinguishes different texts with the same ``doc_id``."""
    return F.struct("doc_id", F.xxhash64("text").alias("version")).alias("identity")


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def with_text(df: DataFrame, text: Column) -> DataFrame:
    """Unpack the ``row`` struct with its text replaced.

    Null text stays null. If ``n_chars`` is present, it is recomputed wherever the text changes.
    """
    old_text = F.col("row.text")
    new_text = F.col("new_text")
    row = F.col("row").withField("text", F.when(old_text.isNotNull(), new_text))
    if "n_chars" in df.schema["row"].dataType.names:
        length = F.when(new_text != old_text, F.length(new_text)).otherwise(
            F.col("row.n_chars")
        )
        row = row.withField("n_chars", length)
    return (
        df.select("row", text.alias("new_text"))
        .select(row.alias("row"))
        .select("row.*")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating the value once even if nested lambdas reuse it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def to_hex64(value: Column) -> Column:
    """Format a 64-bit integer, treated as unsigned, as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))
