"""Test physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from seatkeeper import session
from seatkeeper.jobs import logs
from seatkeeper.operators.joins import lookup_join
from seatkeeper.plans import QUERIES
from tests.rows import AS_OF, ago, audit_log_entry


@pytest.fixture
def plan_of(spark, data_root, capsys):
    """Provide the final plan of a DataFrame or named query, with auto-broadcast disabled."""
    data_dir = str(data_root / "sf0.01")

    def get_final_plan(query) -> str:
        with (
            session.setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
            session.setting(spark, "spark.sql.maxMetadataStringLength", "2000"),
        ):
            df = QUERIES[query](spark, data_dir) if isinstance(query, str) else query
            df.collect()
            capsys.readouterr()
            df.explain()
        return capsys.readouterr().out.rpartition("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def shuffles_of(spark, data_root, capsys):
    """Provide the input columns of each shuffle in a named query, with auto-broadcast disabled."""

    def get_shuffle_columns(name: str) -> list[set[str]]:
        with session.setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            QUERIES[name](spark, str(data_root / "sf0.01")).explain("formatted")
        inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
        assert inputs
        return [set(re.findall(r"(\w+)#\d", columns)) for columns in inputs]

    return get_shuffle_columns


def find_log_scans(plan: str) -> list[str]:
    return [
        line for line in plan.splitlines() if "FileScan" in line and "log_time" in line
    ]


@pytest.mark.parametrize(
    "name",
    [
        "usage_audit",
        "event_level_audit",
        "keyed_prompt_match",
        "prompt_attribution_conflicts",
    ],
)
def test_nearest_match_avoids_cross_joins_and_python_and_scans_payloads_once(
    plan_of, name
):
    plan = plan_of(name)
    assert not re.search("NestedLoop|Cartesian|Python|SinglePartition", plan)
    assert len(find_log_scans(plan)) == 2
    assert sum("json_payload" in scan for scan in find_log_scans(plan)) == 1


def test_conflicts_are_aggregated_before_prompt_id_lookup(shuffles_of):
    shuffles = shuffles_of("prompt_attribution_conflicts")
    assert not any("prompt_id" in columns for columns in shuffles)
    assert not any({"insert_id", "distance_ms"} <= columns for columns in shuffles)


def test_prompt_texts_are_not_shuffled_by_user(shuffles_of):
    shuffles = shuffles_of("event_level_audit")
    assert not any({"user_email", "prompt"} <= columns for columns in shuffles)


def test_audit_window_filter_is_pushed_down(plan_of):
    for scan in find_log_scans(plan_of("usage_audit")):
        assert (
            "GreaterThanOrEqual(log_time" in scan and "LessThanOrEqual(log_time" in scan
        )


def test_audit_prunes_date_partitions_of_stored_log(site, plan_of):
    logs.merge_export(
        site.add(
            log_entries=[audit_log_entry("a", AS_OF), audit_log_entry("b", ago(days=9))]
        ).run()
    )
    audit_df = site.query(
        "usage_audit", locations={"log_entries": str(site.output_dir / "log")}
    )
    scans = find_log_scans(plan_of(audit_df))
    assert scans and all(
        re.search(r"PartitionFilters: \[[^]]*>= 2024-01-29", s) for s in scans
    )


def test_inactive_users_prunes_log_schema_to_three_leaf_fields(plan_of):
    (scan,) = find_log_scans(plan_of("inactive_users"))
    leaf_fields = re.findall(
        r"(\w+):(?:string|timestamp)", scan.partition("ReadSchema")[2]
    )
    assert leaf_fields == ["log_time", "service_name", "principal_email"]
    assert "EqualTo(proto_payload.audit_log.service_name" in scan


def test_usage_cutoff_filter_is_pushed_down(plan_of):
    assert "GreaterThanOrEqual(usage_date,2023-12-31)" in plan_of("daily_usage")


def test_top_users_limit_is_applied_before_shuffle(plan_of):
    plan = plan_of("top_users_per_engine")
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert len(find_log_scans(plan)) == 1


def test_lookup_join_on_aggregated_table_splits_skewed_partition(spark, plan_of):
    key = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0).alias("key")
    df = spark.range(60_000).select(
        key, F.sha2(F.col("id").cast("string"), 256).alias("text")
    )
    lookup_df = df.groupBy("key").count()
    with (
        session.setting(spark, "spark.sql.shuffle.partitions", "32"),
        session.setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1"
        ),
        session.setting(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64KB"
        ),
    ):
        assert "skew=true" in plan_of(lookup_join(df, lookup_df, ["key"]))
