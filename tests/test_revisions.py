"""Tests that revised tables are written and read without shuffling unchanged rows."""

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, hour
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.tables import create_local_dataframe
from tickloom.streaming.revisions import read_current_rows, open_series_table

SCHEMA = "ticker string, ts timestamp, value int"


def test_read_shuffles_only_updated_weeks(spark, workspace, monkeypatch):
    table = open_series_table(spark, workspace.path("values"), SCHEMA)
    assert read_current_rows(table).isEmpty()
    table.upsert(
        create_local_dataframe(
            spark,
            [(ticker, hour(24 * day), 0) for ticker in "AB" for day in range(20)],
            SCHEMA,
        )
    )
    table.upsert(
        create_local_dataframe(
            spark, [("A", hour(24 * 5), 1), ("C", hour(0), 1)], SCHEMA
        ),
        rebalance=False,
    )
    expected = table.read()
    dedup_inputs = []
    original = KeyedTable.newest
    monkeypatch.setattr(
        KeyedTable,
        "newest",
        lambda self, df: dedup_inputs.append(df) or original(self, df),
    )
    assert_same_rows(read_current_rows(table), expected)
    assert dedup_inputs[0].groupBy("ticker").agg(F.count("*")).collect() == [("A", 8)]
