"""What people ask about: topics learned from the prompts by latent Dirichlet allocation."""

from math import log

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatkeeper import session
from seatkeeper.models.lda import with_dominant_topic
from seatkeeper.operators.joins import lookup_join
from seatkeeper.operators.ordering import repartition_deterministically

# With too few topics unrelated themes merge, which misleads more than a theme split in two.
NUM_TOPICS = 16

_HASH_BUCKETS = 1 << 16
_NUM_PASSES = 10
_NUM_TOP_TERMS = 6
_SEED = 7


def compute_topic_volumes(prompts: DataFrame, topics: int = NUM_TOPICS) -> DataFrame:
    """Per engine, month and topic: its prompts, each once, and their share of that month's."""
    month = F.trunc("prompt_time", "month").alias("activity_month")
    wordings = session.checkpoint(
        with_words(prompts)
        .groupBy("engine_id", month, "words")
        .agg(F.count_distinct("prompt_id").alias("prompt_count"))
    )
    # This window sees at most one row per topic.
    all_topics = Window.partitionBy("engine_id", "activity_month")
    return (
        with_topics(wordings, topics)
        .groupBy("engine_id", "activity_month", "topic", "topic_terms")
        .agg(F.sum("prompt_count").alias("prompt_count"))
        .withColumn(
            "topic_share",
            F.col("prompt_count") / F.sum("prompt_count").over(all_topics),
        )
    )


def with_words(prompts: DataFrame) -> DataFrame:
    """Add the distinct ``words`` of each whole prompt, in any script, without stop words."""
    tokens = F.regexp_extract_all(F.lower("prompt"), F.lit(r"\p{L}[\p{L}\p{M}]+"), 0)
    tokenised = prompts.withColumn("_tokens", F.sort_array(F.array_distinct(tokens)))
    remover = StopWordsRemover(
        inputCol="_tokens", outputCol="words", caseSensitive=True
    )
    return remover.transform(tokenised).drop("_tokens")


def with_topics(rows: DataFrame, topics: int = NUM_TOPICS) -> DataFrame:
    """Learn topics from ``words``; add each row's main ``topic`` and that topic's top terms.

    Every distinct wording is learned from, once, so a canned prompt cannot claim the topics for
    itself. No word is left out: words are hashed, and weigh less the more wordings have them. Only
    rows without any word get nulls.
    """
    wordings = repartition_deterministically(
        rows.select("words").filter(F.size("words") > 0).distinct(), "words"
    )
    if wordings.isEmpty():
        null = F.lit(None)
        return rows.withColumns(
            {"topic": null.cast("int"), "topic_terms": null.cast("string")}
        )
    terms = F.transform(
        "words", lambda word: F.pmod(F.hash(word), F.lit(_HASH_BUCKETS))
    )
    hashed = wordings.withColumn("terms", terms)
    labelled = with_dominant_topic(
        hashed, _compute_idf(hashed), topics, _NUM_PASSES, _SEED
    )
    described = lookup_join(
        lookup_join(rows, labelled, ["words"]), _get_top_terms(labelled), ["topic"]
    )
    return described.select(*rows.columns, "topic", "topic_terms")


def _compute_idf(hashed: DataFrame) -> dict[int, float]:
    """The inverse document frequency of the hash buckets in use, of which there is a bound.

    Empty buckets would hold most of each topic's prior, and topics would not compete for words.
    """
    uses = hashed.select(F.explode(F.array_distinct("terms")).alias("term"))
    holders = dict(uses.groupBy("term").count().collect())
    wordings = hashed.count()
    return {
        term: log((wordings + 1) / (holders[term] + 1))
        for term in sorted(holders, key=str)
    }


def _get_top_terms(labelled: DataFrame) -> DataFrame:
    """For each topic, the words that are frequent in it and seldom used outside it."""
    counts = labelled.select("topic", F.explode("words").alias("word")).groupBy(
        "topic", "word"
    )
    # The first window sees one row per topic, and the second is cut before its shuffle.
    own_share = F.col("count") / F.sum("count").over(Window.partitionBy("word"))
    rank = F.row_number().over(
        Window.partitionBy("topic").orderBy(F.desc("score"), "word")
    )
    ranked = F.sort_array(F.collect_list(F.struct("rank", "word")))
    return (
        counts.count()
        .withColumn("score", F.col("count") * own_share)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= _NUM_TOP_TERMS)
        .groupBy("topic")
        .agg(F.array_join(ranked["word"], ", ").alias("topic_terms"))
    )
