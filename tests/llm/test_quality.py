"""Tests for text statistics, robust outlier detection and the rule ensemble classifier."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatkeeper.llm.quality_classifier import (
    RuleEnsemble,
    RuleLearner,
    extract_quality_features,
    score_quality,
)
from seatkeeper.llm.quality_rules import drop_low_quality, evaluate_quality
from seatkeeper.llm.robust_distance import RobustDistance, chi_square_quantile
from seatkeeper.llm.rule_fit import fit_lasso_logistic
from seatkeeper.llm.text_statistics import compute_text_counts
from tests.comparing import assert_same_rows
from tests.llm.documents import (
    assert_no_python_or_cross_join,
    create_corpus_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[pos : pos + 3]) for pos in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        pos + i
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def generate_corrupted_text(seed):
    """Generate test prose that is deliberately corrupted in one of three ways."""
    words = split_words(prose(seed))
    return (" | ".join(words), "### ".join(words), "!! ".join(words).upper())[seed % 3]


def test_text_counts_match_brute_force(spark):
    edge_cases = [
        "a a a a",
        "a b c x a b c",
        "a bc d ab c d",
        "l\n \n \nl\nl \nl\r\n<#>",
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(edge_cases, start=50),
        (60, "a b " * 9000),
    ]
    counts_df = compute_text_counts(
        with_conflicting_columns(create_corpus_df(spark, rows)), F.col("doc_id")
    )
    columns = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    assert_same_rows(
        counts_df.select("carried", *columns),
        [(i, *reference_counts(t)) for i, t in rows],
    )


def test_chi_square_quantiles_match_known_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.999, 7) == pytest.approx(24.322, abs=1e-3)


def test_robust_distance_tolerates_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[400, 380], [380, 400]])
    inliers = rng.multivariate_normal([100, 50], covariance, 1600)
    # These points are typical on each axis and are outliers only because they break the correlation.
    outliers = rng.normal([130, 20], 2, (400, 2))
    rows = [(["a"], point.tolist(), False) for point in inliers]
    rows += [(["a"], point.tolist(), True) for point in outliers]
    rows += [([None], (point + 900).tolist(), False) for point in inliers[:200]]
    points_df = spark.createDataFrame(
        rows, "path array<string>, point array<double>, odd boolean"
    )
    distances = (
        RobustDistance(2, broadcast_groups=0).measure(points_df, F.lit(True)).collect()
    )
    assert min(row.squared_distance for row in distances if row.odd) > 25
    assert max(row.squared_distance for row in distances if not row.odd) < 20


def test_detects_outliers_per_source(spark):
    rows = [(seed, prose(seed), "web", True) for seed in range(70)]
    rows += [
        (seed, generate_corrupted_text(seed), "web", False) for seed in range(70, 79)
    ]
    rows += [
        (seed, generate_corrupted_text(1), "web", False) for seed in range(1000, 1200)
    ]
    rows += [
        (100 + seed, generate_corrupted_text(3 * seed), "tables", True)
        for seed in range(55)
    ]
    rows += [(seed, prose(seed), "books", True) for seed in range(200, 340)]
    rows += [
        (400, prose(400), None, True),
        (401, generate_corrupted_text(401), "tiny", False),
    ]
    rows += [(402, prose(402, 49), "web", False), (403, prose(403, 50), "web", True)]
    docs_df = create_corpus_df(
        spark, [row[:2] for row in rows], source=[row[2] for row in rows]
    )
    verdicts_df = evaluate_quality(docs_df)
    assert_same_rows(
        verdicts_df.select("doc_id", "kept"), [(row[0], row[3]) for row in rows]
    )
    assert_no_python_or_cross_join(verdicts_df)


def test_rejects_excess_digits_duplicate_lines_and_missing_punctuation(spark):
    clean = [prose(seed, 400) for seed in range(100)]
    clean += [f"{prose(100, 400)} in 1999", f"menu\n{prose(101, 400)}\nmenu"]
    # These texts are deliberately corrupted for the test.
    corrupted = [
        clean[0].translate(str.maketrans("aeiou", "01234")),
        clean[0] + "\nmenu" * (len(clean[0].splitlines()) + 2),
        clean[0].replace(".", ""),
    ]
    verdicts = evaluate_quality(
        create_corpus_df(spark, enumerate(corrupted + clean))
    ).collect()
    assert not any(row.base_failed for row in verdicts)
    assert {row.doc_id for row in verdicts if not row.kept} == {0, 1, 2}


def test_drop_low_quality_returns_passing_rows_unchanged(spark):
    passage = " ".join(split_words(prose(40, 25)))
    repetitive_rows = [
        (40, f"{passage} {prose(41, 50)} {passage}"),
        (41, f"{passage} {prose(41, 49)} {passage}"),
    ]
    rows = [*make_edge_case_rows(), *repetitive_rows]
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, rows, lang=[None] * len(rows))
    )
    expected_df = docs_df.filter("doc_id IS NULL OR doc_id IN (-5, 20, 21, 40)")
    assert_same_rows(drop_low_quality(docs_df), expected_df)


def test_evaluate_quality_handles_no_training_data(spark):
    assert evaluate_quality(create_corpus_df(spark, [])).isEmpty()
    assert (
        evaluate_quality(create_corpus_df(spark, [(1, "short")])).first().kept is False
    )


def test_lasso_weights_are_optimal():
    rng = np.random.default_rng(1)
    features = rng.random((3000, 12)) < 0.4
    features[:, 0] = True
    labels = (
        rng.random(3000) < np.where(features[:, 1] & ~features[:, 2], 0.9, 0.2)
    ).astype(float)
    weights = fit_lasso_logistic(features, labels, 0.02)
    gradient = features.T @ (1 / (1 + np.exp(-(features @ weights))) - labels) / 3000
    assert np.flatnonzero(weights).tolist() == [0, 1, 2]
    assert gradient[:3] == pytest.approx([0, -0.02, 0.02], abs=1e-3)
    assert np.abs(gradient[3:]).max() <= 0.02


def test_sparse_rule_ensemble_classifies_held_out_documents(spark):
    rows = [
        (seed, generate_corrupted_text(seed) if seed % 4 == 0 else prose(seed))
        for seed in range(600)
    ]
    label_rows = [(seed, int(seed % 4 > 0)) for seed in range(400)]
    edge_case_labels = [(1, 0), (2, 1), (3, None), (None, 1), (5, 7)]
    labels_df = spark.createDataFrame(
        label_rows + edge_case_labels, "doc_id long, quality int"
    )
    features_df = extract_quality_features(create_corpus_df(spark, rows))
    model = RuleLearner(max_rows=300).fit(features_df, labels_df)
    assert 0 < len(model.rules) < 30
    assert model == RuleLearner(max_rows=300).fit(features_df.repartition(3), labels_df)

    score = RuleEnsemble.from_json(model.to_json()).score()
    held_out = (
        features_df.filter("doc_id >= 400").select("doc_id", score >= 0.7).collect()
    )
    assert (
        np.mean([predicted == (doc_id % 4 > 0) for doc_id, predicted in held_out])
        >= 0.98
    )


@pytest.mark.parametrize("labelled, score", [([], 0.5), ([(3, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labelled, score):
    labels_df = spark.createDataFrame(labelled, "doc_id long, quality int")
    scores_df = score_quality(
        with_conflicting_columns(create_corpus_df(spark, make_edge_case_rows())),
        labels_df,
    )
    assert_same_rows(
        scores_df, [(doc_id, score) for doc_id, _ in make_edge_case_rows()]
    )
    assert score_quality(create_corpus_df(spark, []), labels_df).isEmpty()
