"""String expressions with Unicode support where Spark's built-ins only handle ASCII."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return F.regexp_extract(text, r"(?s)\P{IsWhite_Space}(?:.*\P{IsWhite_Space})?", 0)


def squeeze(text: Column) -> Column:
    """Trim the text and collapse consecutive whitespace into a single space."""
    return F.trim(F.regexp_replace(text, r"\p{IsWhite_Space}+", " "))


def is_non_empty(text: Column) -> Column:
    """Check whether text is neither null nor empty. Never returns null."""
    return text.isNotNull() & (text != "")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def last_path_segment(path: Column) -> Column:
    """Return the text after the last slash, or the whole resource name if it has no slash."""
    return F.substring_index(path, "/", -1)


def tidy_identifier(identifier: Column) -> Column:
    """An identifier made readable: ``crew_PACK-3x`` gives ``Crew Pack 3X``.

    Every run of letters is capitalised, also after a digit, which ``initcap`` does not do.
    """

    def capitalise(token: Column) -> Column:
        capitalised = F.concat(
            F.upper(F.left(token, F.lit(1))), F.lower(F.substr(token, F.lit(2)))
        )
        return F.when(token.rlike(r"^\p{L}"), capitalised).otherwise(token)

    tokens = F.regexp_extract_all(
        F.translate(identifier, "-_", "  "), F.lit(r"\p{L}+|\P{L}+"), 0
    )
    return F.array_join(F.transform(tokens, capitalise), "")
