"""Test that streaming jobs produce the same tables regardless of input order, batching and restarts."""

import os
import time
from random import Random
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.jobs import discover_jobs
from shelfcast.sinks import layers
from shelfcast.sinks.catalog import Table
from shelfcast.sinks.layers import LayeredTable
from shelfcast.sources.landing import LANDING_SCHEMAS, read_table
from shelfcast.streaming.podcasts import stream_shows_latest
from shelfcast.streaming.sales import stream_folder_sales, stream_workbook_ingest
from tests.brute_force.files import workbook_audit
from tests.support.faults import crash_after
from tests.support.landing import write_landing
from tests.support.odd_tables import START, odd_tables, search_body, show
from tests.support.rows import assert_same_rows, collect_rows

STREAMED_TABLES = {
    "stream_workbook_ingest": ["workbook_files"],
    "stream_sales_by_brand_month": ["sheet_rows"],
    "stream_folder_sales": ["folder_events"],
    "stream_episode_mentions": ["episode_responses"],
    "stream_shows_latest": ["show_responses"],
    "stream_response_health": ["show_responses", "episode_responses"],
}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_out_of_order_batches_with_crashes_match_single_batch(
    spark, database, odd_dir, tmp_path, name
):
    job = discover_jobs()[name]
    source_tables = STREAMED_TABLES[name]
    tables = odd_tables()
    shuffled = {
        table: Random(5).sample(tables[table], len(tables[table]))
        for table in source_tables
    }
    data_dir = write_landing(
        tmp_path,
        **{table: rows for table, rows in tables.items() if table not in source_tables}
    )
    for batch in range(3):
        existing_files = set(tmp_path.glob("*/*.parquet"))
        write_landing(
            tmp_path, **{table: rows[batch::3] for table, rows in shuffled.items()}
        )
        # Backdate each batch to a year before the previous one to simulate files restored from a backup.
        for file in set(tmp_path.glob("*/*.parquet")) - existing_files:
            os.utime(file, (time.time(), time.time() - batch * 365 * 24 * 3600))
        if batch:
            # Crash batch 1 after it commits to the job's first table, and batch 2 after it commits to the last.
            num_commits = 1 if batch == 1 else len(database.snapshots())
            with crash_after(Table, "publish", num_commits), pytest.raises(
                StreamingQueryException, match="crashed"
            ):
                job(spark, data_dir, database)
        result_df = job(spark, data_dir, database)
    assert_same_rows(result_df, job(spark, odd_dir))


@pytest.mark.parametrize(
    ("name", "stored"),
    [
        ("stream_shows_latest", "latest_shows_changes"),
        ("stream_episode_mentions", "mention_alerts_changes"),
        ("stream_folder_sales", "folder_paths"),
    ],
)
def test_small_batch_rewrites_no_files_and_compaction_preserves_results(
    spark, database, odd_dir, tmp_path, name, stored
):
    job, [source_table], tables = (
        discover_jobs()[name],
        STREAMED_TABLES[name],
        odd_tables(),
    )
    job(
        spark,
        write_landing(tmp_path, **tables | {source_table: tables[source_table][2:]}),
        database,
    )
    initial_files = set(database.scan(stored).inputFiles())
    job(
        spark,
        write_landing(tmp_path, **{source_table: tables[source_table][:1]}),
        database,
    )
    assert initial_files and initial_files <= set(database.scan(stored).inputFiles())
    with patch.object(layers, "_first_to_fold", return_value=0):
        result_df = job(
            spark,
            write_landing(tmp_path, **{source_table: tables[source_table][1:2]}),
            database,
        )
    assert not initial_files & set(database.scan(stored).inputFiles())
    assert_same_rows(result_df, job(spark, odd_dir))


def test_late_put_does_not_undo_delete_and_empty_groups_are_dropped(
    spark, database, tmp_path
):
    def make_sale_row(delivery_id, year):
        return (
            delivery_id,
            year,
            START,
            1,
            "Alfa",
            1,
            "Creme",
            START.date().replace(year=year),
            5,
        )

    def get_yearly_sales_after(*events):
        data_dir = write_landing(
            tmp_path, folder_events=[(*event, START) for event in events]
        )
        return dict(
            collect_rows(
                stream_folder_sales(spark, data_dir, database).select("ano", "vendas")
            )
        )

    write_landing(
        tmp_path,
        sheet_rows=[
            make_sale_row(1, 2020),
            make_sale_row(1, 2021),
            make_sale_row(2, 2021),
            make_sale_row(3, 2022),
        ],
    )
    assert get_yearly_sales_after((1, "a", "put", 1), (2, "b", "put", 2)) == {
        2020: 5,
        2021: 5,
    }
    assert get_yearly_sales_after((4, "a", "delete", None)) == {2021: 5}
    assert get_yearly_sales_after((3, "a", "put", 3)) == {2021: 5}


def test_invalid_workbooks_are_recorded_as_rejected(spark, database, odd_dir):
    stream_workbook_ingest(spark, odd_dir, database)
    invalid_paths = [
        (path,) for path, status, *_ in workbook_audit(odd_dir) if status != "ok"
    ]
    assert_same_rows(
        database.scan("rejected_workbooks").dropna().select("path"), invalid_paths
    )


def test_failed_responses_and_invalid_shows_are_quarantined(spark, database, tmp_path):
    responses = [
        (1, "a", START, search_body(show(1), show(2, name=None))),
        (2, "a", START, None),
    ]
    assert (
        stream_shows_latest(
            spark, write_landing(tmp_path, show_responses=responses), database
        ).count()
        == 1
    )
    rejected_df = database.scan("rejected_shows").select(
        "response_id", "item_no", "reason"
    )
    assert_same_rows(
        rejected_df, [(1, 2, "name is missing"), (2, None, "malformed response")]
    )


def test_stream_fails_to_start_with_existing_tables_but_no_checkpoint(
    spark, database, odd_dir
):
    paths_table = LayeredTable(
        database, "folder_paths", LANDING_SCHEMAS["folder_events"]
    )
    paths_table.add(read_table(spark, odd_dir, "folder_events"), last_batch=7)
    with pytest.raises(RuntimeError, match="start it in a new database"):
        stream_folder_sales(spark, odd_dir, database)
