"""Tests for input tables, the shared folder and job output stores."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from seatkeeper import session
from seatkeeper.sources import keyed
from seatkeeper.sources.files import Location
from seatkeeper.sources.ledger import Ledger
from seatkeeper.sources.snapshots import SnapshotTable
from seatkeeper.sources.tables import InputError, Tables
from tests.comparing import assert_same_rows
from tests.rows import AS_OF, Site, audit_log_entry, license_row
from tests.stopping import stopped_before


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path / "output"))


def create_numbers_df(spark, *rows):
    return spark.createDataFrame(list(rows), "part int, value int")


def test_reports_missing_column_and_type_mismatch(site, tmp_path):
    licenses_df = (
        site.add(user_licenses=[license_row("a")]).run().tables["user_licenses"]
    )
    path = str(tmp_path / "broken")
    licenses_df.drop("last_login_time").withColumn(
        "row_order", F.lit("1")
    ).write.parquet(path)
    error_pattern = "row_order is string, not bigint.*last_login_time is missing"
    with pytest.raises(InputError, match=error_pattern):
        site.run(locations={"user_licenses": path}).tables.check("user_licenses")


def test_reports_missing_nested_field(site, tmp_path):
    path = str(tmp_path / "broken")
    pruned_payload = F.col("proto_payload").dropFields("audit_log.method_name")
    site.run().tables["log_entries"].withColumn(
        "proto_payload", pruned_payload
    ).write.parquet(path)
    with pytest.raises(
        InputError, match="proto_payload.audit_log.method_name is missing"
    ):
        site.run(locations={"log_entries": path}).tables.check("log_entries")


def test_reports_missing_and_unknown_tables(spark, tmp_path):
    with pytest.raises(InputError, match="subscriptions"):
        Tables(spark, str(tmp_path)).check("subscriptions")
    with pytest.raises(InputError, match="unknown table"):
        Tables(spark, str(tmp_path), {"logs": "somewhere"})


@pytest.mark.parametrize("file_format", ["json", "orc"])
def test_reads_log_entries_from_non_parquet_formats(site, tmp_path, file_format):
    entries_df = (
        site.add(log_entries=[audit_log_entry("a", AS_OF), audit_log_entry(None, None)])
        .run()
        .tables["log_entries"]
    )
    path = str(tmp_path / f"log.{file_format}")
    entries_df.write.save(path, file_format)
    tables = site.run(locations={"log_entries": path}).tables
    tables.check("log_entries")
    assert_same_rows(tables["log_entries"], entries_df)


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    site = Site(spark, tmp_path / "a folder")
    fingerprint = site.run().tables.fingerprint("user_licenses")
    assert site.run().tables.fingerprint("user_licenses") == fingerprint
    assert (
        site.add(user_licenses=[]).run().tables.fingerprint("user_licenses")
        != fingerprint
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_ledger_keeps_first_write_per_label(spark, folder):
    ledger = Ledger(folder, "run_id")
    assert ledger.read("run_id string, value int").isEmpty()
    ledger.record("007", create_numbers_df(spark, (0, 1)))
    assert_same_rows(ledger.record("007", create_numbers_df(spark, (0, 2))), [(0, 1)])
    ledger.record("8", create_numbers_df(spark, (0, 3)))
    assert_same_rows(ledger.read("run_id string, value int"), [("007", 1), ("8", 3)])


def test_snapshot_replaces_only_specified_partitions(spark, folder):
    table = SnapshotTable(folder, "part")
    first = table.replace("a", create_numbers_df(spark, (1, 10), (2, 20), (3, 30)))
    second = table.replace(
        "b", create_numbers_df(spark, (2, 21), (4, 41)), partitions={2, 3, 4}
    )
    assert_same_rows(table.read(), [(1, 10), (2, 21), (4, 41)])
    assert_same_rows(table.read(partitions={1, 3}), [(1, 10)])
    assert_same_rows(table.read(first), [(1, 10), (2, 20), (3, 30)])
    assert table.before(second) == first


def test_snapshot_write_is_idempotent_per_label(spark, folder):
    table = SnapshotTable(folder)
    first = table.replace("run-a", create_numbers_df(spark, (1, 10)))
    table.replace("a", create_numbers_df(spark, (1, 11)))
    assert table.replace("run-a", create_numbers_df(spark, (1, 12))) == first
    assert_same_rows(table.read(), [(1, 11)])


def test_failed_write_preserves_previous_snapshot(spark, folder):
    table = SnapshotTable(folder)
    table.replace("a", create_numbers_df(spark, (1, 10)))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(
            "b", spark.range(8).select((1 / (F.col("id") - 7)).alias("value"))
        )
    with stopped_before("version="):
        table.replace("b", create_numbers_df(spark, (1, 11)))
    assert_same_rows(table.read(), [(1, 10)])
    assert [child.name for child in folder.glob("*")] == ["version=00000001-a"]


def totals(rows):
    return rows.groupBy("part").agg(F.sum("value").alias("value"))


def test_keyed_table_stores_one_row_per_key(spark, folder):
    table = keyed.KeyedTable(folder, ["part"], totals, buckets=4)
    table.upsert("a", create_numbers_df(spark, (1, 1), (1, 2), (2, 5)))
    for _ in range(2):
        table.upsert("b", create_numbers_df(spark, (1, 10)))
    assert_same_rows(table.snapshots.read().select("part", "value"), [(1, 13), (2, 5)])


def test_upsert_rewrites_only_affected_buckets(spark, folder):
    full_df = spark.range(50_000).selectExpr("int(id) AS part", "1 AS value")
    base_snapshot = keyed.KeyedTable(folder, ["part"], totals, buckets=16).upsert(
        "base", full_df
    )
    table = keyed.KeyedTable(folder, ["part"], totals, buckets=3)
    for batch_id in range(2):
        snapshot = table.upsert(f"small-{batch_id}", create_numbers_df(spark, (7, 1)))
        assert len(base_snapshot.folders.items() & snapshot.folders.items()) == 15
    assert_same_rows(
        table.read(keys=create_numbers_df(spark, (7, 0), (8, 0))), [(7, 3), (8, 1)]
    )

    table.upsert("large", full_df)
    assert table.snapshots.read().agg(F.count("*"), F.sum("value")).first() == (
        50_000,
        100_002,
    )
