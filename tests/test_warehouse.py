from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hearthwatt.functions.clock import epoch_day
from hearthwatt.sources.scratch import get_scratch_dir
from hearthwatt.sources.table import Table
from hearthwatt.sources.warehouse import Warehouse, WriteConflict
from tests.support.compare import to_sorted_rows
from tests.support.tables import create_df_from_tuples

NAMES_TABLE = Table("names", "serial bigint, name string", ("name",), serial="serial")
DAILY_TABLE = Table(
    "daily",
    "day date, name string, value int",
    ("day", "name"),
    time="day",
    days_per_folder=1,
)
VERSIONED_TABLE = Table(
    "versioned", DAILY_TABLE.ddl, DAILY_TABLE.key, time="day", version=("value",)
)
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


@pytest.fixture
def warehouse(spark, target):
    return Warehouse(spark, target)


def upsert_rows(warehouse, table, *rows):
    with warehouse.transaction() as tx:
        tx.upsert(table, create_df_from_tuples(tx.spark, table.ddl, rows))


def test_missing_table_reads_as_empty_with_declared_schema(warehouse):
    assert not warehouse.snapshot().exists(NAMES_TABLE)
    assert warehouse.read(NAMES_TABLE).dtypes == [
        ("serial", "bigint"),
        ("name", "string"),
    ]
    assert warehouse.read(NAMES_TABLE).isEmpty()


def test_root_defaults_to_unique_path_in_scratch_dir(spark):
    assert Warehouse(spark).root.startswith(get_scratch_dir(spark))
    assert Warehouse(spark).root != Warehouse(spark).root


def test_failed_write_rolls_back_entire_transaction(spark, warehouse):
    upsert_rows(warehouse, DAILY_TABLE, (MONDAY, "a", 1))
    with pytest.raises(PySparkException), warehouse.transaction() as tx:
        tx.replace(
            DAILY_TABLE,
            create_df_from_tuples(spark, DAILY_TABLE.ddl, [(MONDAY, "a", 2)]),
        )
        assert to_sorted_rows(tx.read(DAILY_TABLE)) == [(MONDAY, "a", 2)]
        tx.append(
            NAMES_TABLE,
            spark.range(1).select(F.raise_error("lost").cast("string").alias("name")),
        )
    assert to_sorted_rows(warehouse.read(DAILY_TABLE)) == [(MONDAY, "a", 1)]
    assert not warehouse.snapshot().exists(NAMES_TABLE)


def test_insert_absent_preserves_existing_rows_and_assigns_higher_serials(
    spark, warehouse
):
    upsert_rows(warehouse, NAMES_TABLE, (900_000, "old"))
    for _ in range(2):
        with warehouse.transaction() as tx:
            tx.insert_absent(
                NAMES_TABLE,
                create_df_from_tuples(
                    spark, "name string", [("old",), ("new",), (None,)]
                ),
            )
    serials = {
        name: serial for serial, name in to_sorted_rows(warehouse.read(NAMES_TABLE))
    }
    assert warehouse.read(NAMES_TABLE).count() == len(set(serials.values())) == 3
    assert min(serials.values()) == serials["old"] == 900_000


def test_upsert_rewrites_only_affected_partitions(warehouse):
    upsert_rows(
        warehouse, DAILY_TABLE, (MONDAY, "a", 1), (TUESDAY, "a", 2), (TUESDAY, "b", 3)
    )
    previous_snapshot = warehouse.snapshot()
    upsert_rows(warehouse, DAILY_TABLE, (TUESDAY, "a", 0))
    assert to_sorted_rows(warehouse.read(DAILY_TABLE)) == [
        (MONDAY, "a", 1),
        (TUESDAY, "a", 0),
        (TUESDAY, "b", 3),
    ]
    (monday_file,) = warehouse.read(DAILY_TABLE, [epoch_day(MONDAY)]).inputFiles()
    assert monday_file in previous_snapshot.read(DAILY_TABLE).inputFiles()
    assert (TUESDAY, "a", 2) in to_sorted_rows(previous_snapshot.read(DAILY_TABLE))


def test_read_returns_highest_version_before_and_after_compaction(warehouse):
    upsert_rows(
        warehouse,
        VERSIONED_TABLE,
        (MONDAY, "a", 5),
        (MONDAY, "a", 4),
        (TUESDAY, "a", 1),
    )
    upsert_rows(warehouse, VERSIONED_TABLE, (MONDAY, "a", 3), (TUESDAY, "a", 2))
    expected = [(MONDAY, "a", 5), (TUESDAY, "a", 2)]
    assert to_sorted_rows(warehouse.read(VERSIONED_TABLE)) == expected
    assert (
        to_sorted_rows(warehouse.read(VERSIONED_TABLE, [epoch_day(TUESDAY)]))
        == expected[1:]
    )
    with warehouse.transaction() as tx:
        tx.compact(VERSIONED_TABLE)
    assert to_sorted_rows(warehouse.snapshot().versions(VERSIONED_TABLE)) == expected


def test_concurrent_writes_to_different_tables_conflict(spark, warehouse):
    with pytest.raises(WriteConflict), warehouse.transaction() as tx:
        tx.append(
            NAMES_TABLE, create_df_from_tuples(spark, NAMES_TABLE.ddl, [(1, "a")])
        )
        upsert_rows(warehouse, DAILY_TABLE, (MONDAY, "a", 1))
    assert (
        warehouse.read(NAMES_TABLE).count(),
        warehouse.read(DAILY_TABLE).count(),
    ) == (0, 1)


def test_later_commit_fails_on_concurrent_writes_to_same_table(spark, warehouse):
    with pytest.raises(WriteConflict), warehouse.transaction() as tx:
        tx.append(
            NAMES_TABLE, create_df_from_tuples(spark, NAMES_TABLE.ddl, [(1, "slow")])
        )
        upsert_rows(warehouse, NAMES_TABLE, (1, "fast"))
    assert to_sorted_rows(warehouse.read(NAMES_TABLE)) == [(1, "fast")]


def test_table_definitions_are_persisted_and_views_are_queryable(spark, warehouse):
    upsert_rows(warehouse, VERSIONED_TABLE, (MONDAY, "a", 1))
    upsert_rows(warehouse, VERSIONED_TABLE, (MONDAY, "a", 2))
    with warehouse.transaction() as tx:
        tx.create(NAMES_TABLE)
    assert warehouse.snapshot().tables() == [VERSIONED_TABLE, NAMES_TABLE]
    warehouse.snapshot().create_views()
    assert to_sorted_rows(
        spark.sql("SELECT value, serial FROM versioned LEFT JOIN names USING (name)")
    ) == [(2, None)]


def test_unused_folders_contain_exactly_the_unreferenced_files(warehouse):
    upsert_rows(warehouse, DAILY_TABLE, (MONDAY, "a", 1), (TUESDAY, "a", 2))
    upsert_rows(warehouse, NAMES_TABLE, (1, "a"))
    assert warehouse.unused_folders() == []
    for value in (3, 4):
        upsert_rows(warehouse, DAILY_TABLE, (TUESDAY, "a", value))
    upsert_rows(warehouse, NAMES_TABLE, (1, "a"))

    def list_parquet_files(*folders):
        return {
            file.as_uri().replace("%3D", "=")
            for folder in folders
            for file in Path(folder).rglob("*.parquet")
        }

    referenced_files = {
        file
        for table in (DAILY_TABLE, NAMES_TABLE)
        for file in warehouse.read(table).inputFiles()
    }
    assert len(warehouse.unused_folders()) == 3
    assert (
        list_parquet_files(*warehouse.unused_folders())
        == list_parquet_files(warehouse.root) - referenced_files
    )


def test_truncate_does_not_delete_files(warehouse):
    upsert_rows(warehouse, NAMES_TABLE, (1, "a"))
    files_before = set(Path(warehouse.root).rglob("*"))
    with warehouse.transaction() as tx:
        tx.truncate(NAMES_TABLE)
    assert warehouse.read(NAMES_TABLE).isEmpty()
    assert files_before <= set(Path(warehouse.root).rglob("*"))
