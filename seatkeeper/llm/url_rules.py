"""URL allowlists and blocklists, matched with an equi-join on hash prefixes.

Each URL is expanded into candidate expressions: every host suffix combined with every path prefix.
Expressions are joined to rules on the first four bytes of their SHA-256, and matches are verified
against the full digest. The cost per URL therefore does not grow with the number of rules.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatkeeper.llm.columns import text_or_empty
from seatkeeper.operators.joins import lookup_join

ALLOW = "allow"
BLOCK = "block"

# Rule tables up to this size are broadcast; larger ones use a shuffle join.
BROADCAST_BYTES = 16 << 20

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_PREFIX_BYTES = 4
_ROW_OVERHEAD_BYTES = 100


def create_rules_df(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """A table of rules from a few pairs such as ``("block", "example.org/es/")``."""
    pairs = F.array(*(F.struct(F.lit(verdict), F.lit(rule)) for verdict, rule in rules))
    rule_structs = pairs.cast("array<struct<verdict: string, rule: string>>")
    return spark.range(1, numPartitions=1).select(F.inline(rule_structs))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the host, path, best matching rule and verdict for each (``page_id``, ``url``) row.

    The host follows the first ``://`` and is lowercased (ASCII only). The path ends before ``?`` or
    ``#``. Both are empty if the URL is null or has no ``://``. Duplicate pages are preserved.

    Each rule has a ``verdict`` and a ``rule`` string, which is a host followed by a path prefix. It
    matches URLs with that prefix on the host or any of its subdomains. The longest matching rule
    takes precedence; ties are broken by longer host, then block over allow. Unmatched URLs get a
    null rule and the default verdict. Rules with a null in either field are ignored.
    """
    url = text_or_empty("url")
    parsed_urls = pages.select(
        "page_id",
        _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    hashed_rules = _hash_rules(rules)
    host_depths, path_lengths, estimated_bytes = hashed_rules.agg(
        F.collect_set("depth"),
        F.collect_set("path_length"),
        F.sum(F.octet_length("rule") + _ROW_OVERHEAD_BYTES),
    ).first()
    if (estimated_bytes or 0) <= broadcast_bytes:
        hashed_rules = F.broadcast(hashed_rules)

    precedence = F.struct(F.length("rule"), "depth", F.col("verdict") == BLOCK)
    best_matches = (
        _hash_url_expressions(
            parsed_urls.select("host", "path").distinct(), host_depths, path_lengths
        )
        .join(hashed_rules, "hash_prefix")
        # Use startswith instead of equality so that Spark does not make the digest a join key.
        .filter(F.startswith("digest", "rule_digest"))
        .groupBy("host", "path")
        .agg(F.max_by(F.struct("rule", "verdict"), precedence).alias("best"))
    )
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    classified = lookup_join(parsed_urls, best_matches, ["host", "path"])
    return classified.select("page_id", "host", "path", "best.rule", verdict)


def _hash_rules(rules: DataFrame) -> DataFrame:
    host = _lower_ascii(F.substring_index("rule", "/", 1))
    path = F.substr("rule", F.length(host) + 1)
    digest = _digest(F.concat(host, path))
    return rules.dropna(subset=["verdict", "rule"]).select(
        "verdict",
        F.concat(host, path).alias("rule"),
        _depth(host).alias("depth"),
        F.length(path).alias("path_length"),
        digest.alias("rule_digest"),
        F.substring(digest, 1, _PREFIX_BYTES).alias("hash_prefix"),
    )


def _hash_url_expressions(
    urls: DataFrame, host_depths: list[int], path_lengths: list[int]
) -> DataFrame:
    """Hash each URL's expressions, limited to the host depths and path lengths used by rules."""

    def explode_up_to(values: list[int], max_value: Column) -> Column:
        candidates = F.lit(sorted(values)).cast("array<int>")
        return F.explode(F.filter(candidates, lambda value: value <= max_value))

    host_suffix = F.call_function(
        "substring_index", F.col("host"), F.lit("."), -F.col("labels")
    )
    path_prefix = F.left("path", "characters")
    return (
        urls.withColumn("labels", explode_up_to(host_depths, _depth(F.col("host"))))
        .withColumn("characters", explode_up_to(path_lengths, F.length("path")))
        .select(
            "host", "path", _digest(F.concat(host_suffix, path_prefix)).alias("digest")
        )
        .withColumn("hash_prefix", F.substring("digest", 1, _PREFIX_BYTES))
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _depth(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def _digest(expression: Column) -> Column:
    return F.unhex(F.sha2(expression, 256))
