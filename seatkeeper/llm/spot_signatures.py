"""Document fingerprinting with spot signatures (SpotSigs; Theobald, Siddharth and Paepcke, 2008).

Stop words are common in prose and rare in menus and banners. A signature is a stop word (anchor)
plus the next few content words, and a text's fingerprint is the set of its signature hashes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatkeeper import session
from seatkeeper.llm.columns import let, text_or_empty
from seatkeeper.operators.joins import lookup_join

# Articles, auxiliaries, conjunctions and prepositions of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be by for from has have in is it of on or that the this to was were with
    auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du est et la le les pas pour que qui sur un une
    con del el en es las los para por se una y
    """.split())

SIMILARITY_THRESHOLD = 0.8

# Prevents floating-point rounding from pruning a pair that is exactly at the threshold.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SpotSigs:
    """Extract and compare spot signatures.

    Attributes:
        anchors: Lowercase stop words. Each starts a chain and is skipped within other chains.
        chain_length: The number of content words in a signature.
        spot_distance: The stride between the content words in a chain.
        threshold: The minimum Jaccard similarity for two sets to match.
    """

    anchors: frozenset[str] = STOP_WORDS
    chain_length: int = 2
    spot_distance: int = 1
    threshold: float = SIMILARITY_THRESHOLD

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.chain_length, self.spot_distance) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and chains must take some words"
            )

    def signatures(self, text: Column) -> Column:
        """Return the sorted, distinct hashes of a text's signatures.

        Tokens are lowercased runs of letters and digits. If a text has no anchors, every token
        starts a chain so that such texts do not all match. A text with no tokens has an empty set.
        """
        tokens = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
        return F.sort_array(F.array_distinct(let(tokens, self._chain_hashes)))

    def length_partition(self, signatures: Column) -> Column:
        """Return the set's size bucket. Matching sets fall in the same or adjacent buckets."""
        width = _EPSILON - log(self.threshold)
        return F.floor(F.log(F.greatest(F.size(signatures), F.lit(1))) / width)

    def matches(self, left: Column, right: Column) -> Column:
        """Check whether two sets meet the threshold, pruning by size before intersecting them."""
        sizes = F.size(left), F.size(right)
        non_adjacent = (
            F.abs(self.length_partition(left) - self.length_partition(right)) > 1
        )
        pruned = non_adjacent | (
            F.least(*sizes) + _EPSILON < self.threshold * F.greatest(*sizes)
        )
        return F.when(pruned, False).otherwise(jaccard(left, right) >= self.threshold)

    def compare(
        self, df: DataFrame, text_col: str, other_cols: Sequence[str]
    ) -> DataFrame:
        """Compare ``text_col`` with each of ``other_cols`` per row, treating nulls as empty text.

        Adds or replaces ``<name>_signatures`` for every text column, plus ``near_<name>`` (the
        Jaccard similarity) and ``matches_<name>`` for each of ``other_cols``.
        """
        signature_cols = {
            name: f"{name}_signatures" for name in (text_col, *other_cols)
        }
        signatures_df = df.withColumns(
            {
                column: self.signatures(text_or_empty(name))
                for name, column in signature_cols.items()
            }
        )
        result_cols = {}
        for name in other_cols:
            pair = F.col(signature_cols[text_col]), F.col(signature_cols[name])
            result_cols |= {
                f"near_{name}": jaccard(*pair),
                f"matches_{name}": self.matches(*pair),
            }
        return signatures_df.withColumns(result_cols)

    def similar_documents(self, docs_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matches in a corpus as equivalence class members and edges between classes.

        Texts with identical signature sets share a class, so duplicates generate no pairs. The
        first DataFrame has ``doc_id`` and ``class_id`` (a digest of the set) for every row. The
        second has ``class_id``, a greater ``other_class_id`` and ``similarity`` per matching pair.
        """
        signatures_df = docs_df.select(
            "doc_id", self.signatures(text_or_empty()).alias("signatures")
        )
        digest = F.md5(F.col("signatures").cast("string"))
        members_df = session.checkpoint(signatures_df.withColumn("class_id", digest))
        classes_df = session.checkpoint(
            members_df.drop("doc_id").dropDuplicates(["class_id"])
        )
        pairs_df = lookup_join(
            self._candidates(classes_df), classes_df, ["class_id"], "inner"
        )
        pairs_df = lookup_join(
            pairs_df, _add_other_prefix(classes_df), ["other_class_id"], "inner"
        )
        similarity = jaccard(F.col("signatures"), F.col("other_signatures")).alias(
            "similarity"
        )
        scored_df = pairs_df.select("class_id", "other_class_id", similarity)
        return members_df.drop("signatures"), scored_df.filter(
            F.col("similarity") >= self.threshold
        )

    def _chain_hashes(self, tokens: Column) -> Column:
        offsets = [self.spot_distance * (i + 1) for i in range(self.chain_length)]
        anchors = sorted(self.anchors)

        def hash_chain(head: Column, content_words: Column, start: Column) -> Column:
            return F.xxhash64(
                head, *(F.get(content_words, start + offset - 1) for offset in offsets)
            )

        def hash_anchored_chains(content_words: Column) -> Column:
            positions = F.transform(
                tokens, lambda word, pos: F.when(word.isin(anchors), pos)
            )
            # Anchor i is preceded by i anchors, and therefore by pos - i content words.
            return F.transform(
                F.array_compact(positions),
                lambda pos, i: hash_chain(tokens[pos], content_words, pos - i),
            )

        def hash_all_chains(content_words: Column) -> Column:
            unanchored = F.transform(
                tokens, lambda word, pos: hash_chain(word, tokens, pos + 1)
            )
            return F.when(
                F.size(content_words) < F.size(tokens),
                hash_anchored_chains(content_words),
            ).otherwise(unanchored)

        return let(F.filter(tokens, lambda word: ~word.isin(anchors)), hash_all_chains)

    def _candidates(self, classes_df: DataFrame) -> DataFrame:
        """Return pairs of classes with similar set sizes that share one of their rarest signatures.

        Uses prefix filtering: with all sets in the same order, rarest first, each set's suffix
        from the first shared signature must be long enough to contain the required overlap.
        """
        postings_df = classes_df.select(
            "class_id", F.explode("signatures").alias("signature")
        )
        frequencies_df = lookup_join(
            postings_df,
            postings_df.groupBy("signature").count(),
            ["signature"],
            "inner",
        )
        rarest_first = F.sort_array(F.collect_list(F.struct("count", "signature")))
        index_df = session.checkpoint(
            frequencies_df.groupBy("class_id")
            .agg(rarest_first["signature"].alias("ordered"))
            .select(
                "class_id",
                F.size("ordered").alias("size"),
                self.length_partition(F.col("ordered")).alias("partition"),
                F.posexplode("ordered").alias("rank", "signature"),
            )
            .withColumn("left", F.col("size") - F.col("rank"))
            .filter(F.col("left") + _EPSILON >= self.threshold * F.col("size"))
        )
        probe_partitions = F.explode(F.array("partition", F.col("partition") + 1))
        probes_df = _add_other_prefix(
            index_df.withColumn("partition", probe_partitions)
        )
        min_overlap = (
            self.threshold
            / (1 + self.threshold)
            * (F.col("size") + F.col("other_size"))
        )
        join_conditions = [
            F.col("signature") == F.col("other_signature"),
            F.col("partition") == F.col("other_partition"),
            F.col("class_id") != F.col("other_class_id"),
            F.least("left", "other_left") + _EPSILON >= min_overlap,
        ]
        id_cols = "class_id", "other_class_id"
        ordered_ids = F.least(*id_cols).alias("class_id"), F.greatest(*id_cols).alias(
            "other_class_id"
        )
        return index_df.join(probes_df, join_conditions).select(*ordered_ids).distinct()


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two sets, or 1 if both are empty."""
    total_size = F.size(left) + F.size(right)
    return let(
        F.size(F.array_intersect(left, right)),
        lambda overlap: F.coalesce(
            F.try_divide(overlap, total_size - overlap), F.lit(1.0)
        ),
    )


def _add_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))
