"""Near-duplicate document detection with SimHash.

Fingerprints are deduplicated before comparison. Two fingerprints within Hamming distance r match
on at least one of any r + 1 disjoint bands of bits, so only those that share a band are compared.
Oversized buckets are split the same way on their remaining bits, which bounds the work per task
without losing edges. Tasks emit a spanning forest of their edges rather than all pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatkeeper import session
from seatkeeper.llm.arrays import find_run_starts, rebatch_by_size, rebatch_by_key
from seatkeeper.llm.bit_planes import (
    BITS,
    find_hamming_pairs,
    label_connected_components,
)
from seatkeeper.llm.columns import dedup_key, text_bytes, row_struct
from seatkeeper.operators.components import connected_components
from seatkeeper.operators.joins import lookup_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BUCKET_ROWS = 4096

_HASH_SEED = 42


def find_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for each row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. ``component_id`` is
    the minimum ID in the connected component, and is null only if all its IDs are null. A text
    that is null or has no words gets fingerprint zero and is matched like any other.
    """
    members_df = _assign_components(docs_df, shingle_words, max_distance)
    min_ids_df = members_df.groupBy("component").agg(
        F.min("identity.doc_id").alias("component_id")
    )
    labelled_df = lookup_join(members_df, min_ids_df, ["component"])
    return labelled_df.select("identity.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component, with the minimum ID, even with duplicate IDs or rows."""
    nulls_last_key = F.struct(F.col("identity.doc_id").isNull(), "identity")
    representatives_df = (
        _assign_components(docs_df, shingle_words, max_distance)
        .groupBy("component")
        .agg(F.min_by("identity", nulls_last_key).alias("identity"))
    )
    tiebreaker = F.col("row").dropFields("text").cast("string")
    return (
        docs_df.select(dedup_key(), row_struct())
        .groupBy("identity")
        .agg(F.min_by("row", tiebreaker).alias("row"))
        .join(representatives_df, "identity")
        .select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of a UTF-8 text as a signed integer.

    A bit is set if it is set in the XXH64 of more than half the shingles, counting duplicates.
    Only ASCII letters are lowercased. A text shorter than a shingle is treated as one shingle.
    """
    words = text.lower().split()
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED)))
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def cluster_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return each ``fingerprint`` with a near match, and its cluster's minimum as ``component``."""
    if max_distance < 0 or bucket_rows < 1 << max_distance:
        raise ValueError("max_distance must lie between 0 and log2(bucket_rows)")
    distinct_df = session.checkpoint(fingerprints_df.select("fingerprint").distinct())
    edges_df = (
        _buckets(distinct_df, max_distance + 1, bucket_rows)
        .repartition("bucket")
        .sortWithinPartitions("bucket", "fingerprint")
        .mapInArrow(
            partial(_build_spanning_edges, radius=max_distance), "high long, low long"
        )
    )
    return connected_components(edges_df.distinct()).withColumnRenamed(
        "node", "fingerprint"
    )


def _assign_components(
    docs_df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``identity``, ``fingerprint`` and its component's minimum fingerprint."""

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            values = [
                fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
            ]
            yield batch.set_column(1, "fingerprint", pa.array(values, pa.int64()))

    schema = docs_df.select(dedup_key()).schema.add("fingerprint", "long")
    texts_df = docs_df.select(dedup_key(), text_bytes())
    fingerprints_df = session.checkpoint(
        texts_df.mapInArrow(compute_fingerprints, schema)
    )
    clustered_df = lookup_join(
        fingerprints_df,
        cluster_fingerprints(fingerprints_df, max_distance),
        ["fingerprint"],
    )
    return clustered_df.withColumn("component", F.coalesce("component", "fingerprint"))


def _buckets(distinct_df: DataFrame, num_bands: int, bucket_rows: int) -> DataFrame:
    """Assign fingerprints to size-bounded buckets so every near-duplicate pair shares a bucket.

    A bucket is identified by the bitmask ``fixed`` and the values of the masked bits.
    """
    bucket = F.xxhash64("fixed", F.col("fingerprint").bitwiseAND(F.col("fixed")))
    df, masks, completed_dfs = (
        distinct_df.withColumn("fixed", F.lit(0).cast("long")),
        [0],
        [],
    )
    while True:
        child_masks = F.map_from_arrays(
            F.lit(np.array(masks, np.int64)),
            F.array(*(F.lit(_build_band_masks(mask, num_bands)) for mask in masks)),
        )
        df = df.select(
            "fingerprint", F.explode(child_masks[F.col("fixed")]).alias("fixed")
        )
        # Deduplicate because different oversized buckets can split into the same child bucket.
        df = (df.distinct() if completed_dfs else df).withColumn("bucket", bucket)
        sizes_df = df.groupBy("bucket", "fixed").count()
        oversized_df = session.checkpoint(sizes_df.filter(F.col("count") > bucket_rows))
        masks = oversized_df.agg(F.collect_set("fixed")).first()[0]
        if not masks:
            return reduce(DataFrame.unionByName, completed_dfs, df).select(
                "bucket", "fingerprint"
            )
        completed_dfs.append(
            lookup_join(df, oversized_df, ["bucket", "fixed"], "left_anti")
        )
        df = session.checkpoint(
            lookup_join(df, oversized_df, ["bucket", "fixed"], "left_semi")
        )


def _build_band_masks(fixed_mask: int, num_bands: int) -> np.ndarray:
    """Split the unset bits round-robin into bands and OR each band with ``fixed_mask``."""
    free_bits = [1 << bit for bit in range(BITS) if not fixed_mask >> bit & 1]
    band_masks = np.array(
        [sum(free_bits[band::num_bands]) for band in range(num_bands)], np.uint64
    )
    return band_masks.view(np.int64) | fixed_mask


def _build_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from each fingerprint to the minimum of its component within the bucket."""
    for batch in rebatch_by_key(batches, "bucket"):
        values = batch["fingerprint"].to_numpy()
        bounds = np.append(find_run_starts(batch["bucket"].to_numpy()), len(values))
        stops = np.repeat(bounds[1:], np.diff(bounds))
        pairs = find_hamming_pairs(values.view(np.uint64), stops, radius)
        roots = values[label_connected_components(len(values), *pairs)]
        yield pa.record_batch(
            {"high": values[values != roots], "low": roots[values != roots]}
        )
