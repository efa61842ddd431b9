from random import Random
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.checks import fail_on
from shelfcast.plans.sales.merged import sales_sorted_export
from shelfcast.schemas import INTEGER, SALE, TEXT, record
from shelfcast.sinks.catalog import Database, Table
from shelfcast.sinks.csv_export import CsvExport
from shelfcast.sinks.layers import LayeredTable
from shelfcast.sinks.scratch import materialized, get_checkpoint_folder
from tests.support.faults import SimulatedCrash, crash_in
from tests.support.odd_tables import random_texts
from tests.support.rows import (
    assert_same_rows,
    read_exported_files,
    local_path,
    collect_rows,
)

NUMBERS_SCHEMA = record(id=INTEGER, tens=INTEGER)


def numbers(spark, start, end):
    return spark.range(start, end, numPartitions=2).withColumn(
        "tens", F.expr("id div 10")
    )


def failing(df):
    return fail_on(df, F.when(F.col("id") % 10 == 7, "unlucky"))


def test_view_reflects_table_updates_and_keeps_original_definition(spark, database):
    for end in (3, 5):
        table = database.ensure_table("numbers", NUMBERS_SCHEMA)
        database.ensure_view(
            "total", f"SELECT sum(id) AS total, {end} AS defined_at FROM {table.name}"
        )
        table.overwrite(numbers(spark, 0, end))
    assert collect_rows(database.scan("total")) == [(10, 3)]


@pytest.mark.parametrize("partition_by", [[], ["tens"]])
def test_failed_write_leaves_table_unchanged(spark, database, partition_by):
    table = database.ensure_table("numbers", NUMBERS_SCHEMA, partition_by)
    table.overwrite(numbers(spark, 0, 15), run=1)
    with pytest.raises(PySparkException, match="unlucky"):
        table.overwrite(failing(numbers(spark, 10, 30)), run=2)
    assert_same_rows(database.scan("numbers"), numbers(spark, 0, 15))
    assert table.notes == {"run": 1}
    assert not any(snapshots.superseded() for snapshots in database.snapshots())


@pytest.mark.parametrize("step", [(CsvExport, "draft"), (Table, "publish")])
def test_crash_before_table_publish_leaves_table_and_export_unchanged(
    spark, database, step
):
    table = database.ensure_table("numbers", NUMBERS_SCHEMA)
    table.overwrite(numbers(spark, 0, 3), database.export("numbers"))
    with crash_in(*step), pytest.raises(SimulatedCrash):
        table.overwrite(numbers(spark, 3, 6), database.export("numbers"))
    assert_same_rows(table.scan(), numbers(spark, 0, 3))
    assert_same_rows(
        database.export("numbers").read(NUMBERS_SCHEMA), numbers(spark, 0, 3)
    )


def test_task_retries_do_not_duplicate_or_lose_rows(spark, database):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    published_df = database.publish(
        "numbers",
        numbers(spark, 0, 50_000).mapInArrow(fail_first_attempt, NUMBERS_SCHEMA),
    )
    assert_same_rows(published_df, numbers(spark, 0, 50_000))


def test_merge_rewrites_only_affected_partitions(spark, database):
    table = database.ensure_table("numbers", NUMBERS_SCHEMA, ["tens"])
    table.overwrite(numbers(spark, 0, 25))
    unaffected_files = {file for file in table.scan().inputFiles() if "tens=0" in file}
    table.merge(numbers(spark, 25, 35), DataFrame.union)
    table.merge(numbers(spark, 10, 20), DataFrame.subtract)
    assert_same_rows(table.scan(), numbers(spark, 0, 35).filter("tens <> 1"))
    assert unaffected_files and unaffected_files < set(table.scan().inputFiles())


@pytest.mark.parametrize("partition_by", [[], ["tens"]])
def test_catalog_syncs_with_commits_from_another_catalog(spark, database, partition_by):
    database.ensure_table("numbers", NUMBERS_SCHEMA, partition_by).overwrite(
        numbers(spark, 0, 20), run=1
    )
    other_database = Database(spark, f"{database.name}_other", database.folder.uri)
    other_table = other_database.ensure_table("numbers", NUMBERS_SCHEMA, partition_by)
    assert (other_table.scan().count(), other_table.notes) == (20, {"run": 1})
    other_table.overwrite(numbers(spark, 15, 40))
    other_table.merge(numbers(spark, 40, 45), DataFrame.union)
    assert_same_rows(
        database.ensure_table("numbers", NUMBERS_SCHEMA, partition_by).scan(),
        numbers(spark, 15, 45),
    )


def test_commit_survives_crash_before_catalog_update(spark, database):
    table = database.ensure_table("numbers", NUMBERS_SCHEMA, ["tens"])
    with crash_in(Table, "_repoint"), pytest.raises(SimulatedCrash):
        table.overwrite(numbers(spark, 0, 20))
    assert (
        database.ensure_table("numbers", NUMBERS_SCHEMA, ["tens"]).scan().count() == 20
    )


def test_conflicting_concurrent_write_is_rejected(spark, database):
    first_writer, second_writer = (
        database.ensure_table("numbers", NUMBERS_SCHEMA) for _ in range(2)
    )
    first_writer.overwrite(numbers(spark, 0, 3))
    with pytest.raises(FileExistsError):
        second_writer.overwrite(numbers(spark, 0, 9))
    assert database.scan("numbers").count() == 3


def test_ensure_table_rejects_existing_external_table(database, tmp_path):
    database.ensure_external_table("numbers", NUMBERS_SCHEMA, str(tmp_path))
    with pytest.raises(ValueError, match="exists already"):
        database.ensure_table("numbers", NUMBERS_SCHEMA)


def test_publish_rejects_schema_mismatch(spark, database):
    database.ensure_table("numbers", NUMBERS_SCHEMA)
    with pytest.raises(ValueError, match="with other columns"):
        database.publish("numbers", spark.range(3))


def test_cleanup_removes_only_current_run_snapshots_and_retains_previous_snapshot(
    spark, database
):
    table = database.ensure_table("numbers", NUMBERS_SCHEMA)
    table_dir = local_path(database.folder.uri) / "tables" / "numbers"
    (table_dir / "snapshot_of_an_earlier_run").mkdir()
    for end in (1, 2, 3):
        table.overwrite(numbers(spark, 0, end))
    [snapshots] = database.snapshots()
    assert [local_path(uri).name for uri in snapshots.superseded()] == [
        "snapshot_of_an_earlier_run"
    ]
    assert len(list(table_dir.glob("snapshot_*"))) == 3


def test_export_writes_standard_csv_and_overwrites_previous_export(spark, database):
    texts = [
        'a,"b"',
        " padded ",
        "line\nbreaks\r\n",
        "\ttab",
        "back\\",
        '\\"',
        "\U0001f3a7",
        "#",
        "null",
    ]
    texts += filter(None, random_texts(Random(10), 2000))
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    export = database.export("texts")
    export.write(df.limit(2))
    export.write(df.coalesce(1))
    assert read_exported_files(export) == [
        [["id", "text"], *([str(index), text] for index, text in enumerate(texts))]
    ]
    assert len(list(local_path(database.folder.uri).rglob("*.csv"))) == 1
    assert_same_rows(export.read(df.schema), df)
    with pytest.raises(Exception, match="CSV header does not conform"):
        export.read(record(text=TEXT, id=TEXT)).collect()


def test_export_does_not_overwrite_unmanaged_folder(spark, database):
    unmanaged_file = local_path(database.export("numbers").uri) / "theirs.csv"
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.touch()
    with pytest.raises(FileExistsError, match="not an export"):
        database.export("numbers").write(numbers(spark, 0, 3))
    assert unmanaged_file.exists()


def test_compaction_merges_small_layers_and_skips_large_layer(spark, database):
    layers = LayeredTable(database, "numbers", NUMBERS_SCHEMA, DataFrame.distinct)
    assert layers.add(numbers(spark, 0, 1000)) == 1000
    large_layer_files = set(layers.scan().inputFiles())
    for batch in range(9):
        layers.add(numbers(spark, 2000, 2002 + batch // 8), batch=batch)
    assert large_layer_files < set(layers.scan().inputFiles())
    assert_same_rows(
        layers.table.scan().groupBy("layer").count(), [(0, 1000), (1, 2), (2, 3)]
    )
    assert_same_rows(layers.newest(), numbers(spark, 2000, 2003))


def test_partially_written_export_cannot_be_read(spark, database):
    with pytest.raises(PySparkException, match="unlucky"):
        database.export("numbers").write(failing(numbers(spark, 0, 10)))
    with pytest.raises(FileNotFoundError):
        database.export("numbers").read(NUMBERS_SCHEMA)


def test_sorted_export_is_globally_ordered_across_files(spark, database, odd_dir):
    sorted_rows = sorted(collect_rows(sales_sorted_export(spark, odd_dir, database)))
    files = read_exported_files(database.export("sorted_sales"))
    assert len(files) > 1 and all(records[0] == SALE.names for records in files)
    assert [row for records in files for row in records[1:]] == [
        list(map(str, row[1:])) for row in sorted_rows
    ]


def test_materialized_writes_to_checkpoint_folder_and_cleans_up_on_exit(spark):
    with materialized(numbers(spark, 0, 3)) as df:
        file = local_path(df.inputFiles()[0])
        assert file.exists() and file.is_relative_to(
            local_path(get_checkpoint_folder(spark).uri)
        )
    assert not file.exists()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
