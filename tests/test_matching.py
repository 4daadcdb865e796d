"""Compare time-based joins with brute-force results on data with many ties and boundary cases."""

import random
from datetime import datetime

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from seatkeeper import session
from seatkeeper.operators import attribution
from seatkeeper.operators.exclusive import match_one_to_one, match_uncontested
from seatkeeper.operators.greedy_pairs import pair_slice
from seatkeeper.operators.nearest import with_neighbours
from seatkeeper.operators.ordering import assign_row_numbers
from seatkeeper.operators.timeline import with_adjacent_queries
from seatkeeper.plans.audit import exclusive_prompt_match
from seatkeeper.plans.sql import get_sql
from tests.comparing import assert_same_rows, run_sql
from tests.rows import TICK, ago, audit_log_entry, prompt

# Timestamps on both sides of the Unix epoch catch divisions that truncate towards zero.
ORIGIN = datetime(1970, 1, 1)
TOLERANCE_MS = 5

QUERY_COLUMNS = (
    "insert_id string, user_email string, engine_id string, log_time timestamp"
)
PROMPT_COLUMNS = (
    "prompt_id string, prompt string, engine_id string, prompt_time timestamp"
)

# Each distribution samples an offset in microseconds for a query (side 0) or a prompt (side 1).
TIME_DISTRIBUTIONS = {
    "sparse": lambda rng, side: rng.randrange(-600, 600) * 500
    + rng.choice([-1, 0, 0, 1]),
    "dense": lambda rng, side: rng.randrange(-15_000, 15_000),
    "one_instant": lambda rng, side: rng.choice(
        [0] * 30 + [rng.randrange(-3_000, 3_000)]
    ),
    "one_millisecond": lambda rng, side: rng.randrange(900),
    "facing_bursts": lambda rng, side: side * 3_500 + rng.randrange(1_500),
}


def generate_timeline(shape: str, size: int = 150):
    """Generate synthetic queries and prompts whose IDs are uncorrelated with their timestamps."""
    rng = random.Random(shape)
    engines = ["desk"] * 6 + ["wiki", None]
    return [
        [
            (
                f"{prefix}{n}",
                rng.choice("abc"),
                rng.choice(engines),
                ORIGIN + offset * TICK,
            )
            for n, offset in enumerate(
                TIME_DISTRIBUTIONS[shape](rng, side) for _ in range(size)
            )
        ]
        for side, prefix in enumerate("qp")
    ]


def create_dataframes(spark, queries, prompts):
    return (
        spark.createDataFrame(queries, QUERY_COLUMNS),
        spark.createDataFrame(prompts, PROMPT_COLUMNS),
    )


def find_candidate_prompts(query, prompts, same_engine=True):
    """Return (distance, time, text, ID) for each prompt within the tolerance of a query."""
    return [
        (distance, time, text, prompt_id)
        for prompt_id, text, engine, time in prompts
        if (distance := abs(time - query[3]) // (1000 * TICK)) < TOLERANCE_MS
        and (not same_engine or (engine is not None and engine == query[2]))
    ]


def match_closest_first(queries, prompts) -> dict:
    """Match all candidate pairs greedily by distance, returning query ID -> (prompt ID, distance)."""
    return match_greedily(
        (p[0], q[0], p[3]) for q in queries for p in find_candidate_prompts(q, prompts)
    )


def match_greedily(pairs) -> dict:
    matches, matched_prompt_ids = {}, set()
    for distance, query_id, prompt_id in sorted(pairs):
        if query_id not in matches and prompt_id not in matched_prompt_ids:
            matches[query_id] = (prompt_id, distance)
            matched_prompt_ids.add(prompt_id)
    return matches


@pytest.mark.parametrize("shape", TIME_DISTRIBUTIONS)
def test_matches_nearest_prompt_across_engines(spark, shape):
    queries, prompts = generate_timeline(shape)
    matched_df = attribution.match_by_time(
        *create_dataframes(spark, queries * 2, prompts * 2), TOLERANCE_MS
    )
    assert_same_rows(
        matched_df.select(
            "insert_id", "distance_ms", "prompt_time", "prompt", "prompt_id"
        ),
        [
            (q[0], *min(find_candidate_prompts(q, prompts, False), default=[None] * 4))
            for q in queries
        ],
    )


@pytest.mark.parametrize("shape", TIME_DISTRIBUTIONS)
def test_nearest_prompt_and_candidate_count_per_engine(spark, shape):
    queries, prompts = generate_timeline(shape)
    matched_df = attribution.match_by_engine(
        *create_dataframes(spark, queries * 2, prompts * 2), TOLERANCE_MS
    )
    candidates_by_query = {
        query[0]: find_candidate_prompts(query, prompts) for query in queries
    }
    assert_same_rows(
        matched_df.select("insert_id", "candidate_count", "prompt_id"),
        [
            (q, len(rows), min(rows)[3] if rows else None)
            for q, rows in candidates_by_query.items()
        ],
    )


def test_keyed_match_with_nulls_and_duplicate_ids(site):
    assert site.rows("keyed_prompt_match") == []
    query_time = ago(seconds=60)
    # These users and prompts are synthetic.
    entries = [
        audit_log_entry("ann", query_time, insert_id="q1"),
        audit_log_entry("bo", query_time, insert_id="q1", engine_id=None),
        audit_log_entry("cy", query_time, insert_id=None, engine_id="wiki"),
        audit_log_entry("ann", None),
        prompt("", ago(seconds=90) + TICK, insert_id="p1"),
        prompt("again", ago(seconds=30) - TICK, insert_id="p1"),
        prompt("unnamed", ago(seconds=30) - TICK, insert_id=None),
        prompt("too early", ago(seconds=90), engine_id="wiki"),
        prompt("no engine", query_time, engine_id=None),
        prompt(None, query_time),
    ]
    assert_same_rows(
        site.add(log_entries=entries * 2).query("keyed_prompt_match"),
        [
            ("q1", "ann", "desk", 2, "p1", "", 29_999),
            ("q1", "bo", None, 0, None, None, None),
            (None, "cy", "wiki", 0, None, None, None),
        ],
    )


@pytest.mark.parametrize("all_ties", [False, True])
def test_neighbours_include_only_nearest_or_tied_candidates(spark, all_ties):
    # Each case is (candidate offsets, expected neighbours of a probe at 0), in microseconds.
    cases = {
        "one near": ([-4_000, -3_000, 1_000, 4_000], [1_000]),
        "tie across ticks": ([-2_500, -2_000, 4_000], [-2_500, -2_000]),
        "at the edge": ([-4_999], [-4_999]),
        "out of reach": ([-5_001, 6_000], []),
    }
    schema = "name string, at timestamp"
    probes_df = spark.createDataFrame([(name, ORIGIN) for name in cases], schema)
    candidates_df = spark.createDataFrame(
        [
            (name, ORIGIN + offset * TICK)
            for name, (offsets, _) in cases.items()
            for offset in offsets
        ],
        schema,
    )
    result_df = with_neighbours(
        probes_df, candidates_df, "at", TOLERANCE_MS, ["name"], all_ties=all_ties
    )
    actual = {
        row.name: [
            (neighbour.at - ORIGIN) // TICK for neighbour in row.neighbours or []
        ]
        for row in result_df.collect()
    }
    assert actual == {name: expected for name, (_, expected) in cases.items()}


@pytest.mark.parametrize("shape", TIME_DISTRIBUTIONS)
def test_deferring_prompt_id_lookup_does_not_change_conflicts(spark, shape):
    queries_df, prompts_df = create_dataframes(
        spark, *(side * 2 for side in generate_timeline(shape))
    )
    full_df = attribution.match_by_time(queries_df, prompts_df, TOLERANCE_MS)
    times_df = attribution.match_by_time(
        queries_df, prompts_df, TOLERANCE_MS, columns=["prompt_time"]
    )
    expected = attribution.find_conflicts(full_df).collect()
    assert expected
    assert_same_rows(
        attribution.with_prompt_id(attribution.find_conflicts(times_df), prompts_df),
        expected,
    )


def test_conflicts_with_nulls_and_duplicate_ids(site):
    assert site.rows("prompt_attribution_conflicts") == []
    tie_ts, reused_id_ts, null_id_ts, null_text_ts, no_prompt_ts = (
        ago(hours=hours) for hours in range(5)
    )
    # These users and prompts are synthetic.
    entries = [
        prompt("b", tie_ts, insert_id="p1"),
        prompt("", tie_ts, insert_id="p2"),
        prompt("a", reused_id_ts, insert_id="p2"),
        prompt("a", null_id_ts, insert_id=None),
        prompt("b", null_id_ts),
        prompt(None, null_text_ts),
        prompt("a", None),
        audit_log_entry("cy", tie_ts + 1000 * TICK, insert_id=None),
    ]
    for time in (tie_ts, reused_id_ts, null_id_ts, null_text_ts, no_prompt_ts, None):
        entries += [
            audit_log_entry(user, time, insert_id="q") for user in ("ann", "bo", None)
        ]
    assert_same_rows(
        site.add(log_entries=entries * 2).query("prompt_attribution_conflicts"),
        [("p2", tie_ts, 2, 3, "ann"), ("p2", reused_id_ts, 2, 2, "ann")],
    )


@pytest.mark.parametrize("shape", ["sparse", "one_instant"])
def test_range_join_returns_all_pairs_when_hot_buckets_are_sharded(spark, shape):
    queries, prompts = generate_timeline(shape)
    pairs_df = attribution.join_within_tolerance(
        *create_dataframes(spark, queries, prompts),
        TOLERANCE_MS,
        ["engine_id"],
        queries_per_shard=2,
    )
    unmatched = [[None] * 4]
    assert_same_rows(
        pairs_df.select("insert_id", "prompt_id", "distance_ms"),
        [
            (q[0], p[3], p[0])
            for q in queries
            for p in find_candidate_prompts(q, prompts) or unmatched
        ],
    )


@pytest.mark.parametrize("shape", TIME_DISTRIBUTIONS)
def test_exclusive_match_is_exact_when_ties_span_slices(spark, shape):
    queries, prompts = generate_timeline(shape)
    input_dfs = create_dataframes(spark, queries * 2, prompts * 2)
    # Disable AQE coalescing so this small input spans multiple partitions, as a large one would.
    with session.setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        matched_df = match_one_to_one(*input_dfs, TOLERANCE_MS, slice_rows=64)
    expected = match_closest_first(queries, prompts)
    assert_same_rows(
        matched_df, [(*q[:2], *expected.get(q[0], (None, None))) for q in queries]
    )


def test_slice_size_stays_bounded_for_sub_millisecond_burst(spark, monkeypatch):
    def pair_slice_with_size_check(entries, tolerance_ms):
        # A slice also receives up to four neighbouring entries per engine.
        if len(entries) > 64 + 8:
            raise ValueError(f"a task got {len(entries)} entries")
        return pair_slice(entries, tolerance_ms)

    monkeypatch.setattr(
        "seatkeeper.operators.greedy_pairs.pair_slice", pair_slice_with_size_check
    )
    queries, prompts = generate_timeline("one_millisecond", size=600)
    matched_df = match_one_to_one(
        *create_dataframes(spark, queries, prompts), TOLERANCE_MS, slice_rows=64
    )
    expected = match_closest_first(queries, prompts)
    assert_same_rows(
        matched_df, [(*q[:2], *expected.get(q[0], (None, None))) for q in queries]
    )


def test_exclusive_match_resolves_chained_ties_across_all_slices(spark):
    queries, prompts = (
        [
            (f"{prefix}{n:03d}", "a", "desk", ORIGIN + (2 * n + side) * 2000 * TICK)
            for n in range(100)
        ]
        for side, prefix in enumerate("qp")
    )
    matched_df = match_one_to_one(
        *create_dataframes(spark, queries, prompts), TOLERANCE_MS, slice_rows=64
    )
    assert_same_rows(
        matched_df, [(f"q{n:03d}", "a", f"p{n:03d}", 2) for n in range(100)]
    )


def test_only_contested_entries_remain_for_iterative_matching(spark):
    offsets_ms = {
        "q-first": 0,
        "p-plain": 20,
        "q-plain": 24,
        "q-alone": 40,
        "p-alone": 45,
        "q-left": 60,
        "p-between": 62,
        "q-right": 64,
        "p-last": 80,
    }
    entries_df = spark.createDataFrame(
        [
            ("e", ORIGIN + 1000 * ms * TICK, key[0] == "p", key)
            for key, ms in offsets_ms.items()
        ],
        "engine_id string, at timestamp, is_prompt boolean, entry_id string",
    )
    with session.setting(spark, "spark.sql.shuffle.partitions", "1"):
        pairs_df, contested_df = match_uncontested(entries_df, TOLERANCE_MS)
    assert_same_rows(pairs_df, [("q-plain", "p-plain", 4)])
    contested_ids = {row.entry_id for row in contested_df.collect()}
    assert contested_ids == {"q-first", "q-left", "p-between", "q-right", "p-last"}


def test_exclusive_match_on_sample_log(spark, data_root):
    data_dir = data_root / "sf0.01"
    _, pairs = run_sql(data_dir, get_sql("stream_prompt_pairs"))
    matches = match_greedily(
        (ms, query, prompt) for query, prompt, _, ms in pairs if prompt
    )
    expected = {
        (query, user, *matches.get(query, (None, None))) for query, _, user, _ in pairs
    }
    assert_same_rows(exclusive_prompt_match(spark, str(data_dir)), expected)


instants = st.lists(st.integers(-4, 30).map(lambda step: step * 400), max_size=25)


@given(instants, instants)
def test_slice_without_neighbours_is_fully_resolved(query_times, prompt_times):
    sides = [
        [
            (f"{prefix}{n}", "", "desk", ORIGIN + offset * TICK)
            for n, offset in enumerate(times)
        ]
        for prefix, times in (("q", query_times), ("p", prompt_times))
    ]
    entries = pa.table(
        {
            "engine_id": pa.array(
                [row[2] for side in sides for row in side], pa.string()
            ),
            "entry_id": pa.array(
                [row[0] for side in sides for row in side], pa.string()
            ),
            "at": pa.array(query_times + prompt_times, pa.int64()),
            "is_prompt": [False] * len(query_times) + [True] * len(prompt_times),
        }
    )
    pairs = [
        tuple(row.values()) for row in pair_slice(entries, TOLERANCE_MS).to_pylist()
    ]
    assert_same_rows(
        pairs, [(query, *pair) for query, pair in match_closest_first(*sides).items()]
    )


@pytest.mark.parametrize("slice_rows", [2, 1024])
def test_finds_adjacent_queries_and_running_count_per_probe(spark, slice_rows):
    rng = random.Random(slice_rows)

    def random_timestamp():
        return ORIGIN + rng.randrange(60) * TICK

    queries = [
        (f"q{n}", rng.choice("aaabc"), None, random_timestamp()) for n in range(120)
    ]
    probes = [(n, rng.choice("aaabd"), random_timestamp()) for n in range(40)]
    result_df = with_adjacent_queries(
        spark.createDataFrame(
            probes, "probe int, user_email string, probe_time timestamp"
        ),
        spark.createDataFrame(queries * 2, QUERY_COLUMNS),
        ["probe"],
        slice_rows,
    )
    expected = []
    for probe, user, time in probes:
        query_times = [query[3] for query in queries if query[1] == user]
        first_probe_time = min(other[2] for other in probes if other[1] == user)
        previous_time = max((t for t in query_times if t <= time), default=None)
        next_time = min((t for t in query_times if t > time), default=None)
        running_count = sum(first_probe_time < t <= time for t in query_times)
        expected.append((probe, user, time, previous_time, next_time, running_count))
    assert_same_rows(result_df, expected)


def test_row_numbers_are_contiguous_across_partitions(spark):
    df = spark.range(200_000).selectExpr("id", "sha2(string(id), 256) AS padding")
    numbered_df, total = assign_row_numbers(df, [df.id.desc()], "line")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert total == 200_000
    assert numbered_df.filter("line <> 200000 - id").isEmpty()
