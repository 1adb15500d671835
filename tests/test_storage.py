"""Tests for dataset publishing, keyed tables and scratch storage."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.helpers import hour, plan_text
from tickloom.sources.keyed_table import KeyedTable, partition_by_period
from tickloom.sources.scratch import materialize, new_scratch_path, scratch_scope
from tickloom.sources.tables import create_local_dataframe

KEY_VALUE_SCHEMA = "key int, value string"


def test_publish_does_not_overwrite_directory_with_unrelated_files(spark, workspace):
    notes_path = Path(workspace.path("responses/notes.txt"))
    notes_path.parent.mkdir(parents=True)
    notes_path.write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        workspace.publish("responses", spark.range(1))
    assert notes_path.exists()


def test_failed_publish_preserves_previous_version(spark, workspace):
    workspace.publish("numbers", spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        workspace.publish(
            "numbers",
            spark.range(9).selectExpr("if(id = 8, raise_error('stopped'), id) AS id"),
        )
    assert spark.read.parquet(workspace.path("numbers")).count() == 3
    assert workspace.publish("numbers", spark.range(5)).count() == 5
    assert (
        spark.read.parquet(workspace.path("editions/numbers-*-replaced")).count() == 3
    )


@pytest.fixture
def pairs(spark, workspace):
    return KeyedTable(
        spark, workspace.path("pairs"), KEY_VALUE_SCHEMA, ("key",), snapshot_every=3
    )


def upsert_rows(table, *rows):
    return table.upsert(create_local_dataframe(table.spark, rows, KEY_VALUE_SCHEMA))


def content(table):
    return sorted(map(tuple, table.read().collect()))


def test_upsert_keeps_latest_row_across_snapshots(pairs):
    assert content(pairs) == []
    for version in range(5):
        upsert_rows(pairs, (0, str(version)), (version + 1, None))
    assert content(pairs) == [(0, "4"), *((key, None) for key in range(1, 6))]
    assert len(pairs.obsolete_folders()) == 3
    pairs.compact()
    assert pairs.versions().count() == 6
    assert not any(
        folder in path
        for folder in pairs.obsolete_folders()
        for path in pairs.read().inputFiles()
    )


def test_late_row_merge_prunes_partitions_and_commits_add_no_joins(
    spark, workspace, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    table = KeyedTable(
        spark,
        workspace.path("days"),
        "ts timestamp, value int",
        ("ts",),
        partition_by_period(days=1),
    )

    def make_rows(value, *days):
        return create_local_dataframe(
            spark, [(hour(24 * day), value) for day in days], table.schema
        )

    def read_matching_rows():
        return table.read(table.sharing_keys_with(make_rows(0, 0, 9)))

    def list_partition_files(day):
        return list(
            Path(table.path).glob(
                f"data/*/part={int(hour(24 * day).timestamp()) // 86_400}/*.parquet"
            )
        )

    table.upsert(make_rows(0, *range(10)))
    plan_shapes = set()
    for value in range(1, 5):
        table.upsert(make_rows(value, 9))
        plan = plan_text(read_matching_rows())
        plan_shapes.add((plan.count("Join "), plan.count("FileScan")))
    assert plan_shapes == {(2, 1)}

    # Deliberately corrupt the other partitions so that any attempt to read them fails the test.
    for day in range(1, 9):
        list_partition_files(day)[0].write_bytes(b"not Parquet")
    table.merge(
        make_rows(7, 0, 9),
        lambda df: df.groupBy("ts").agg(F.sum("value").cast("int").alias("value")),
    )
    table.compact()
    assert sorted(row.value for row in read_matching_rows().collect()) == [7, 11]
    assert [len(list_partition_files(day)) for day in range(10)] == [3, *[1] * 8, 7]
    assert sum("part=" in folder for folder in table.obsolete_folders()) == 2


def test_failed_upsert_leaves_table_unchanged(spark, pairs):
    upsert_rows(pairs, (1, "a"))
    failing_df = spark.range(4).selectExpr(
        "int(id) AS key", "if(id = 3, raise_error('stopped'), 'b') AS value"
    )
    with pytest.raises(Exception, match="stopped"):
        pairs.upsert(failing_df)
    assert content(pairs) == [(1, "a")]
    upsert_rows(pairs, (1, "c"))
    assert content(pairs) == [(1, "c")]


def test_replayed_batch_reads_previous_state_and_is_idempotent(pairs):
    upsert_rows(pairs.for_batch(0), (1, "a"))
    upsert_rows(pairs.for_batch(1), (1, "b"))
    assert content(pairs.for_batch(1)) == [(1, "a")]
    assert upsert_rows(pairs.for_batch(1), (1, "again")).first().value == "b"
    assert content(pairs) == [(1, "b")]
    with pytest.raises(RuntimeError, match="checkpoint lost"):
        upsert_rows(pairs.for_batch(0), (2, "would be skipped"))


def test_scratch_tables_use_shared_directory_and_are_deleted_on_scope_exit(spark):
    def get_table_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_dir = get_table_dir(materialize(spark.range(3)))
        assert scoped_dir.exists()
    assert not scoped_dir.exists()
    assert unscoped_df.count() == 3
    assert (
        get_table_dir(unscoped_df).parent
        == Path(urlparse(new_scratch_path(spark)).path).parent
    )
