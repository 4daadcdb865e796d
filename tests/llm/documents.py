"""Small synthetic corpora for the tests."""

import re
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu an er in".split()
_STOP_WORDS = "the of and to in is".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "ÄÖÜ straße İstanbul ΟΔΟΣ e\u0301 \U0001f600\U0001f600 漢字かな",
    "no\u00a0break\u2003space\x1c here\x85 \u00a0 too\x00 nul",
    "it's  we'll 'd  12345 a--b...\n\n\n  indented \n",
    "x" * 5000,
]

# Names that the operators use for intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    row identity version spans cut words lines windows carried point path group leaf kept n_words
    fingerprint component bucket hash salt number place host rule score ids redacted new_text
""".split()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences of synthetic words mixed with stop words and line breaks."""
    rng = Random(seed)

    def generate_word() -> str:
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        return rng.choice(_STOP_WORDS) if rng.random() < 0.25 else synthetic_word

    separators = rng.choices([" ", ". ", ".\n"], [40, 3, 1], k=words)
    sentence_starts = [True, *("." in separator for separator in separators)]
    tokens = (
        generate_word().title() if is_start else generate_word()
        for is_start in sentence_starts
    )
    return "".join(map(str.__add__, tokens, separators)).rstrip()


def create_corpus_df(spark: SparkSession, rows, **columns) -> DataFrame:
    """Create a corpus from (doc_id, text) pairs, with defaults for ``lang`` and ``source``."""
    rows = list(rows)
    texts = [text for _, text in rows]
    arrays = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(columns.get("lang", ["en"] * len(rows)), pa.string()),
        "source": pa.array(columns.get("source", ["web"] * len(rows)), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    return spark.createDataFrame(pa.table(arrays))


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add a column for each of ``CONFLICTING_COLUMN_NAMES``, with its name as the value."""
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering edge-case texts, a very long text, duplicate rows and IDs, and null IDs."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (20, prose(20, 30_000)),
        (21, prose(21)),
        (21, prose(21)),
        (21, prose(22)),
        (None, prose(21)),
        (None, prose(23)),
        (-5, prose(24)),
    ]


def assert_no_python_or_cross_join(df: DataFrame) -> None:
    """Assert that the physical plan has no Python UDFs, Cartesian products or nested loop joins."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", plan)
