"""Queries that run each corpus operator on a data directory with production settings.

Large outputs are reported as digests, so that two runs or two tools can be compared. Call the
operators directly to get the full texts, spans and ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatkeeper.llm import bpe
from seatkeeper.llm.columns import to_hex64, text_bytes, words
from seatkeeper.llm.packing import SequencePacker
from seatkeeper.llm.quality_classifier import score_quality
from seatkeeper.llm.quality_rules import evaluate_quality
from seatkeeper.llm.sharding import assign_shards
from seatkeeper.llm.simhash import find_near_duplicates
from seatkeeper.llm.substring_dedup import SubstringDedup
from seatkeeper.llm.url_rules import ALLOW, BLOCK, classify_urls, create_rules_df

URL_RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)
NUM_SHARDS = 8
QUALITY_SCORE_THRESHOLD = 0.7
PACKER = SequencePacker("byte_bpe_50k.json", end_id=1)
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), create_rules_df(spark, URL_RULES)
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id among its near duplicates."""
    components = find_near_duplicates(read_table(spark, data_dir))
    return components.withColumn("fingerprint", to_hex64(F.col("fingerprint")))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum and slot in one of eight row-balanced shards."""
    manifest = read_table(spark, data_dir).select(
        "doc_id",
        (F.length(text_bytes()).cast("long") + 1).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    # Row-balanced shards are reassigned when the shard count changes, so grown_shard is left null.
    return assign_shards(manifest, NUM_SHARDS).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the ids from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    predicted = (F.col("score") >= QUALITY_SCORE_THRESHOLD).cast("int")
    return score_quality(read_table(spark, data_dir), labels).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    return with_checksums(PACKER.pieces(read_table(spark, data_dir))).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each packed piece's token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, filter result and distance from its source's robust mean."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated = evaluate_quality(read_table(spark, data_dir))
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document duplicates from earlier ones, and hash the remaining text."""
    deduplicated_digest = F.sha2(F.concat_ws(" ", words(F.col("text"))), 256).alias(
        "kept_sha256"
    )
    report = SubstringDedup().report(read_table(spark, data_dir))
    return report.select("doc_id", "n_words", "n_removed", deduplicated_digest)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return bpe.encode(
        read_table(spark, data_dir), WORD_TOKENIZER, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
