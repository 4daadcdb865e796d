"""Test that models beat simple baselines on held-out data, avoid leakage and are reproducible."""

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from seatkeeper import session
from seatkeeper.jobs import models
from seatkeeper.models.demand import GROWTH_HALF_LIFE_DAYS
from seatkeeper.models.lda import with_dominant_topic
from seatkeeper.models.topics import with_topics
from seatkeeper.plans import QUERIES
from seatkeeper.run import Run
from seatkeeper.settings import DEFAULTS
from tests.awkward import generate_edge_case_tables
from tests.comparing import assert_same_rows
from tests.rows import AS_OF, CUTOFF, TICK, ago, audit_log_entry, metric, prompt


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def dormancy(spark, sample):
    return models.score_dormancy(Run(spark, sample))


def roc_auc(scores, labels) -> float:
    differences = scores[labels][:, None] - scores[~labels]
    return (np.sign(differences).mean() + 1) / 2


def test_dormancy_risk_auc_is_at_least_idle_days_baseline(dormancy):
    scored_pdf = dormancy.rows.toPandas()
    metrics = dormancy.quality.first()
    labels = scored_pdf.went_dormant.to_numpy()
    assert metrics.users == len(scored_pdf) > 1000
    assert metrics.risk_auc == pytest.approx(
        roc_auc(scored_pdf.risk.to_numpy(), labels)
    )
    assert metrics.risk_auc >= roc_auc(scored_pdf.idle_days.to_numpy(), labels)
    assert abs(scored_pdf.risk.mean() - labels.mean()) <= 0.1


def test_dormancy_risk_ignores_data_after_cutoff(spark, sample, dormancy, tmp_path):
    history_df = (
        Run(spark, sample)
        .tables["log_entries"]
        .where(F.col("log_time") <= DEFAULTS.cutoff)
    )
    history_df.write.parquet(str(tmp_path / "log_entries.parquet"))
    result_df = QUERIES["dormancy_risk"](spark, str(tmp_path))
    assert_same_rows(
        result_df.select("user_email", "risk"),
        dormancy.rows.select("user_email", "risk"),
    )


def test_dormancy_risk_window_boundaries_without_training_history(site):
    start = CUTOFF - DEFAULTS.threshold
    site.add(
        log_entries=[
            audit_log_entry("too-old", start),
            audit_log_entry("oldest", start + TICK),
            audit_log_entry("oldest", AS_OF),
            audit_log_entry("at-cut", CUTOFF),
            audit_log_entry("at-cut", AS_OF + TICK),
            audit_log_entry("newcomer", CUTOFF + TICK),
        ]
    )
    rows = sorted(site.rows("dormancy_risk"))
    assert [row[:3] for row in rows] == [("at-cut", 0, True), ("oldest", 44, False)]
    assert all(0 <= row[3] <= 1 for row in rows)


def test_forecast_beats_last_known_value_baseline(spark, sample):
    metrics = models.forecast_demand(Run(spark, sample)).quality.first()
    assert metrics.days_compared > 500
    assert metrics.forecast_error <= 0.9 * metrics.last_known_error


def test_forecast_extrapolates_pre_cutoff_trend_and_is_non_negative(site):
    cutoff = date(2024, 1, 16)

    def make_series(engine, offsets, seats_fn):
        return [
            metric(cutoff + timedelta(n), engine=engine, seats_claimed=seats_fn(n))
            for n in offsets
        ]

    site.add(
        usage_metrics=make_series(
            "rising", range(-40, 15), lambda n: 100 + 2 * n if n <= 0 else 7
        )
        + make_series("falling", range(-27, 1), lambda n: 3 - n)
        + make_series("broken", range(-27, 1), lambda n: float("inf") if n % 2 else 5)
        + make_series("young", range(-26, 15), lambda n: 5)
    )
    rows = site.rows("seat_demand_forecast")
    assert len(rows) == 3 * 14
    assert sorted(row for row in rows if row[1] == date(2024, 1, 30)) == [
        ("broken", date(2024, 1, 30), 5.0, None, 5.0),
        ("falling", date(2024, 1, 30), 3.0, None, 0.0),
        ("rising", date(2024, 1, 30), 100.0, 7.0, 128.0),
    ]


def test_growth_is_weighted_fit_over_full_history(site):
    cutoff = date(2024, 1, 16)
    offsets = np.arange(-299, 1)
    # Seat counts grow until 180 days before the cutoff, then stay flat.
    seats = 1000.0 + 5 * np.minimum(offsets + 180, 0)
    days = (cutoff + timedelta(offset) for offset in offsets.tolist())
    site.add(
        usage_metrics=[metric(day, seats_claimed=n) for day, n in zip(days, seats)]
    )
    weights = 2 ** (offsets / GROWTH_HALF_LIFE_DAYS)
    growth = np.polyfit(offsets, seats, 1, w=np.sqrt(weights))[0]
    _, forecasts = zip(
        *sorted(site.rows("seat_demand_forecast", "forecast_day", "forecast"))
    )
    assert growth > 0.1 and np.diff(forecasts) == pytest.approx(growth, abs=1e-5)


def test_segments_are_compact_and_reproducible(spark, sample):
    result_df = QUERIES["user_segments"](spark, sample)
    users_pdf = result_df.toPandas()
    counts = users_pdf[["query_count", "active_days", "idle_days"]].to_numpy()
    features = np.column_stack([np.log1p(counts), users_pdf.search_share])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(users_pdf.segment) == set(range(5))
    centroids = np.array(
        [features[users_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == users_pdf.segment).mean() >= 0.95
    assert ((features - centroids[users_pdf.segment]) ** 2).sum() <= 0.45 * (
        features**2
    ).sum()
    with session.setting(spark, "spark.sql.shuffle.partitions", "2"):
        assert_same_rows(QUERIES["user_segments"](spark, sample), result_df)


def test_users_with_identical_features_share_a_segment(site):
    site.add(
        log_entries=[audit_log_entry(user, ago(days=2)) for user in ("ann", "bo", "cy")]
    )
    assert {row[1:] for row in site.rows("user_segments")} == {(1, 1, 2, 1.0, 0)}


def test_topics_separate_themes_and_count_every_prompt_once(site):
    # Synthetic prompts with a single theme per engine.
    themes = {
        "finance": "invoice budget ledger refund expense tax payment forecast audit payroll",
        "support": "printer laptop password network badge outage monitor keyboard login cable",
        "shipping": "pallet dock customs route supplier freight parcel courier stock crate",
    }
    rng = random.Random(0)
    entries = [
        prompt("the " + " ".join(rng.sample(words.split(), 4)), AS_OF, engine_id=engine)
        for engine, words in themes.items()
        for _ in range(200)
    ]
    site.add(log_entries=[*entries, *entries[:50], prompt("?!", AS_OF, engine_id=None)])
    topic_rows = site.query("prompt_topics").collect()
    no_token_counts = [
        (row.topic, row.prompt_count) for row in topic_rows if row.engine_id is None
    ]
    assert no_token_counts == [(None, 1)]
    assert sum(row.prompt_count for row in topic_rows) == 601
    dominant_theme_counts = Counter()
    for row in topic_rows:
        dominant_theme_counts[row.topic] = max(
            dominant_theme_counts[row.topic], row.prompt_count
        )
    assert dominant_theme_counts.total() >= 0.95 * 601


def test_topics_identify_dominant_theme_among_many_rare_words(site):
    # Synthetic prompts: 75% are about finance and the rest consist of random words.
    rng = random.Random(0)
    finance_terms = "invoice budget ledger refund expense tax payment forecast audit payroll".split()
    noise_texts = (
        " ".join("".join(rng.choices("bcdfgh", k=9)) for _ in range(7))
        for _ in range(1000)
    )
    entries = [
        prompt(" ".join(rng.sample(finance_terms, 4)), AS_OF) for _ in range(3000)
    ]
    site.add(
        log_entries=entries
        + [prompt(text, AS_OF, engine_id="other") for text in noise_texts]
    )
    topic_rows = site.query("prompt_topics").collect()
    assert sum(row.prompt_count for row in topic_rows if row.topic is not None) == 4000
    largest = max(topic_rows, key=lambda row: row.prompt_count)
    assert largest.engine_id == "desk" and set(largest.topic_terms.split(", ")) <= set(
        finance_terms
    )


def test_topics_are_independent_of_shuffle_partition_count(spark):
    # Synthetic documents with no underlying theme that could stabilize the result.
    rng = random.Random(0)
    vocabulary = [f"word{number}" for number in range(60)]
    documents = [(sorted(rng.sample(vocabulary, 4)),) for _ in range(5000)]
    df = spark.createDataFrame(documents, "words array<string>")

    def assign_topics(partitions: str) -> dict:
        with session.setting(spark, "spark.sql.shuffle.partitions", partitions):
            return {tuple(row.words): row.topic for row in with_topics(df, 4).collect()}

    assert assign_topics("2") == assign_topics("8")


@pytest.mark.parametrize("count", [2, 400])
def test_batched_inference_matches_spark_ml(spark, count):
    rng = random.Random(0)
    weights = {term: term % 5 / 2 for term in range(40)}
    documents = [
        [5],
        *(rng.choices(range(40), k=rng.randint(1, 20)) for _ in range(count - 1)),
    ]
    rows = [
        (doc, Vectors.sparse(40, {n: doc.count(n) * weights[n] for n in doc}))
        for doc in documents
    ]
    corpus_df = session.checkpoint(
        spark.createDataFrame(rows, ["terms", "features"]).coalesce(3)
    )
    model = LDA(k=4, seed=3, maxIter=6, subsamplingRate=1.0, learningOffset=1.0).fit(
        corpus_df
    )
    predictions = model.transform(
        with_dominant_topic(corpus_df, weights, 4, passes=6, seed=3)
    ).collect()
    assert len(predictions) == count
    assert [row.topic for row in predictions] == [
        row.topicDistribution.argmax() for row in predictions
    ]


@pytest.mark.parametrize(
    "name", ["user_segments", "prompt_topics", "seat_demand_forecast"]
)
def test_empty_input_returns_no_rows(site, name):
    assert site.rows(name) == []


@pytest.mark.parametrize(
    ("name", "learned", "stated_by"),
    [
        ("dormancy_risk", "risk", "dormancy_outcomes"),
        ("seat_demand_forecast", "forecast", "demand_actuals"),
        ("user_segments", "segment", "usage_profiles"),
    ],
)
def test_non_prediction_columns_match_reference_sql(site, name, learned, stated_by):
    result_df = site.add(**generate_edge_case_tables(seed=5)).query(name)
    assert not result_df.isEmpty() and result_df.where(F.isnull(learned)).isEmpty()
    site.assert_matches_sql(stated_by, result_df.drop(learned))
