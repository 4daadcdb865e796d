"""Tests for the corpus queries and pipeline, using the sample tables."""

import hashlib
import zlib

import duckdb
import numpy as np
import pytest
from seatkeeper.llm import queries, statements
from seatkeeper.llm.chunks import TOKEN_ID_DTYPE, load_tokenizer, read_tokenizer
from tests.comparing import assert_same_rows
from tests.llm.documents import create_corpus_df, make_edge_case_rows, prose


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    return dict(queries.read_table(spark, data_dir).select("doc_id", "text").collect())


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.url_verdicts, statements.URL_VERDICTS_SQL),
        (queries.repeated_passages, statements.REPEATED_PASSAGES_SQL),
    ],
    ids=["url_verdicts", "repeated_passages"],
)
def test_queries_match_reference_sql(spark, data_dir, query, sql):
    with duckdb.connect() as conn:
        for table in ("documents", "pages"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        expected = conn.sql(sql)
        actual_df = query(spark, data_dir)
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df, expected.fetchall())


def test_quality_scores_predict_held_out_labels(spark, data_dir):
    labels_df = queries.read_table(spark, data_dir, "labels")
    rows = queries.quality_scores(spark, data_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) >= 0.95
    )


def test_quality_rules_keep_good_documents_and_reject_bad_ones(spark, data_dir):
    labels_df = queries.read_table(spark, data_dir, "labels")
    verdicts_df = queries.quality_verdicts(spark, data_dir).filter("NOT base_failed")
    rows = verdicts_df.join(labels_df, "doc_id").collect()
    assert np.mean([row.kept for row in rows if row.quality == 1]) >= 0.99
    assert np.mean([row.kept for row in rows if row.quality == 0]) <= 0.1


def test_manifest_records_size_and_checksum_per_document(spark, data_dir, texts):
    manifest_df = queries.shard_manifest(spark, data_dir).select(
        "doc_id", "size", "text_crc32"
    )
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    assert_same_rows(
        manifest_df, [(i, len(t) + 1, zlib.crc32(t)) for i, t in encoded.items()]
    )


def test_round_trip_digests_match_reference_tokenizer(spark, data_dir, texts):
    tokenizer = load_tokenizer(read_tokenizer(queries.WORD_TOKENIZER))

    def compute_digests(text):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        buffers = (
            np.array(ids, TOKEN_ID_DTYPE),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        return len(ids), *(hashlib.sha256(buffer).hexdigest() for buffer in buffers)

    expected = [(doc_id, *compute_digests(text)) for doc_id, text in texts.items()]
    assert_same_rows(queries.bpe_round_trip(spark, data_dir), expected)
