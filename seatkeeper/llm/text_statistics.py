"""Counts and ratios that describe a text, from built-in functions and without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatkeeper.llm.columns import WORD_PATTERN, text_or_empty, words

_WINDOW_WORDS = 3

_CHAR_COUNT_PATTERNS = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": "[0-9]",
    "n_stops": "[.!?]",
}


def compute_text_counts(docs: DataFrame, carried: Column) -> DataFrame:
    """For each row, one ``carried`` column and the counts of its text. A null text is empty.

    - ``n_words`` and ``word_chars``: the runs between ASCII white space, and their code points.
    - ``n_symbols``, ``n_capitals``, ``n_digits``, ``n_stops``: characters of each kind.
    - ``n_lines`` and ``n_dup_lines``: lines with a word, and those equal to an earlier line.
    - ``n_repeat_words``: words inside a three-word window that occurs more than once.
    """
    text = F.col("text")
    tokens = F.col("words")
    lines = F.col("lines")
    split = docs.select(
        carried.alias("carried"), text_or_empty().alias("text")
    ).withColumns(
        {
            "words": words(text),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.concat_ws("", tokens)),
        **{
            name: F.regexp_count(text, F.lit(kind))
            for name, kind in _CHAR_COUNT_PATTERNS.items()
        },
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_words_in_adjacent_duplicates(F.col("windows")),
    }
    return split.withColumn("windows", _sorted_windows(tokens)).select(
        "carried", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def text_ratios() -> dict[str, Column]:
    """Ratios of the counts, which depend little on a text's length. All are 0 without words."""

    def per(count: str, total: str) -> Column:
        return F.col(count) / F.greatest(total, F.lit(1))

    return {
        "chars_per_word": per("word_chars", "n_words"),
        "words_per_line": per("n_words", "n_lines"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "stops_per_word": per("n_stops", "n_words"),
        "capital_share": per("n_capitals", "word_chars"),
        "digit_share": per("n_digits", "word_chars"),
        "dup_line_share": per("n_dup_lines", "n_lines"),
        "repeat_share": per("n_repeat_words", "n_words"),
    }


def _sorted_windows(tokens: Column) -> Column:
    """Every window's text with its start, sorted so that equal windows are neighbours."""

    def window(_: Column, start: Column) -> Column:
        joined = F.concat_ws(
            " ", *(tokens[start + shift] for shift in range(_WINDOW_WORDS))
        )
        return F.struct(joined.alias("text"), start.alias("start"))

    count = F.greatest(F.size(tokens) - (_WINDOW_WORDS - 1), F.lit(0))
    return F.sort_array(F.transform(F.slice(tokens, 1, count), window))


def _count_words_in_adjacent_duplicates(windows: Column) -> Column:
    def repeats(window: Column, at: Column) -> Column:
        return window["text"].isin(
            F.get(windows, at - 1)["text"], F.get(windows, at + 1)["text"]
        )

    def places(window: Column) -> Column:
        return F.array(*(window["start"] + shift for shift in range(_WINDOW_WORDS)))

    return F.size(
        F.array_distinct(F.flatten(F.transform(F.filter(windows, repeats), places)))
    )
