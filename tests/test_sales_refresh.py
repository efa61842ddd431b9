from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfcast.plans.sales.merged import merged_sales
from shelfcast.plans.sales.reports import (
    REPORTS,
    TotalsMismatchError,
    build_rollup,
    sales_rollup_tables,
    write_reports,
)
from shelfcast.plans.staged import sales_csv_load
from shelfcast.plans.workbooks.merge import workbook_merge_export
from shelfcast.plans.workbooks.quarantine import (
    RowCounts,
    refresh_sales_with_quarantine,
)
from shelfcast.plans.workbooks.refresh import (
    RefreshError,
    refresh_sales,
    refresh_sales_in_stages,
)
from shelfcast.schemas import SALE
from shelfcast.sinks.catalog import Database, Table
from shelfcast.sinks.csv_export import CsvExport
from tests.support.faults import SimulatedCrash, crash_in
from tests.support.landing import workbook_files
from tests.support.rows import assert_same_rows, local_path, collect_rows
from tests.support.xlsx import HEADER, workbook

SALES = [
    (1, "Alfa", 1, "Creme", date(2018, 12, 31), 5),
    (1, "Alfa", 1, "Creme", date(2018, 12, 31), 7),
    (2, "Beta", 2, "Loção", date(2019, 1, 1), 4),
    (9, "Alfa", 1, "Creme", date(2019, 1, 15), 3),
    (2, "Beta", 1, "Creme", date(2019, 3, 2), -1),
]
OTHER_SALE = (3, "Gama", 1, "Creme", date(2020, 1, 1), 100)
FOLDER = {
    "a.xlsx": workbook([HEADER, SALES[0], *SALES[:3]]),
    "copy of a.xlsx": workbook([HEADER, SALES[0], *SALES[:3]]),
    "b.xlsx": workbook([row[::-1] for row in (HEADER, *SALES[2:])]),
    **dict.fromkeys(
        ["old.csv", "C.XLSX", "sub/d.xlsx"], workbook([HEADER, OTHER_SALE])
    ),
}


@pytest.fixture(scope="module")
def refreshed(spark):
    database = Database.scratch(spark, "test")
    assert (
        refresh_sales(workbook_files(spark, {"first.xlsx": FOLDER["C.XLSX"]}), database)
        == 1
    )
    assert refresh_sales(workbook_files(spark, FOLDER), database) == 5
    return database


def test_table_and_export_contain_deduplicated_sales_from_top_level_folder(refreshed):
    assert_same_rows(refreshed.scan("sales"), SALES)
    assert_same_rows(refreshed.export("sales").read(SALE), SALES)


def test_views_group_by_name_and_sort_by_year_then_month(refreshed):
    assert {
        report.name: collect_rows(refreshed.scan(report.view)) for report in REPORTS
    } == {
        "month": [(12, 2018, 12), (1, 2019, 7), (3, 2019, -1)],
        "brand_line": [
            ("Alfa", "Creme", 15),
            ("Beta", "Creme", -1),
            ("Beta", "Loção", 4),
        ],
        "brand_month": [
            ("Alfa", 12, 2018, 12),
            ("Alfa", 1, 2019, 3),
            ("Beta", 1, 2019, 4),
            ("Beta", 3, 2019, -1),
        ],
        "line_month": [
            ("Creme", 12, 2018, 12),
            ("Creme", 1, 2019, 3),
            ("Creme", 3, 2019, -1),
            ("Loção", 1, 2019, 4),
        ],
    }


@pytest.mark.parametrize(
    ("content", "message"),
    [
        (None, "the folder holds no workbook"),
        (b"", "bad.xlsx: not a readable workbook"),
        (workbook([HEADER[:5]]), "bad.xlsx: unexpected header"),
        (workbook([[*HEADER, "LOJA"], OTHER_SALE]), "bad.xlsx: unexpected header"),
        (
            workbook([HEADER, OTHER_SALE, (3, None, *OTHER_SALE[2:])]),
            "bad.xlsx: row 3: marca is missing",
        ),
        (
            workbook([HEADER, (*OTHER_SALE[:5], 1.5)]),
            "bad.xlsx: row 2: qtd_venda is invalid",
        ),
        (
            workbook([HEADER, (*OTHER_SALE[:4], "2019-02-30", 1)]),
            "bad.xlsx: row 2: data_venda is invalid",
        ),
    ],
    ids=[
        "no files",
        "no bytes",
        "lost column",
        "extra column",
        "blank cell",
        "fraction",
        "no such day",
    ],
)
def test_invalid_input_fails_refresh_and_leaves_outputs_unchanged(
    spark, refreshed, content, message
):
    files = (
        {} if content is None else {"good.xlsx": FOLDER["C.XLSX"], "bad.xlsx": content}
    )
    snapshots_before = [snapshots.current() for snapshots in refreshed.snapshots()]
    with pytest.raises(RefreshError, match=message):
        refresh_sales(workbook_files(spark, files), refreshed)
    assert [
        snapshots.current() for snapshots in refreshed.snapshots()
    ] == snapshots_before
    assert_same_rows(refreshed.scan("sales"), SALES)


def test_restart_resumes_from_staged_export_without_workbooks(spark, database):
    with crash_in(Table, "overwrite"), pytest.raises(SimulatedCrash):
        refresh_sales_in_stages(workbook_files(spark, FOLDER), database, "run 1")
    assert database.scan("sales").isEmpty()
    for _ in range(2):
        refresh_sales_in_stages(workbook_files(spark, {}), database, "run 1")
        assert_same_rows(database.scan("sales"), SALES)


def test_restart_restages_if_export_is_incomplete(spark, database):
    refresh_sales_in_stages(workbook_files(spark, FOLDER), database, "run 1")
    with crash_in(CsvExport, "publish"), pytest.raises(SimulatedCrash):
        refresh_sales_in_stages(
            workbook_files(spark, {"b.xlsx": FOLDER["b.xlsx"]}), database, "run 2"
        )
    refresh_sales_in_stages(
        workbook_files(spark, {"c.xlsx": FOLDER["C.XLSX"]}), database, "run 2"
    )
    assert collect_rows(database.scan("sales")) == [OTHER_SALE]


def test_refresh_with_quarantine_accounts_for_every_row(spark, database):
    invalid_files = {
        "in/rows.xlsx": workbook(
            [HEADER, SALES[0], (1, "Alfa", 1, None, "2019-02-30", 1.5)]
        ),
        "in/header.xlsx": workbook([HEADER[1:], SALES[0][1:]]),
        "in/empty.xlsx": b"",
    }
    for _ in range(2):
        counts = refresh_sales_with_quarantine(
            workbook_files(spark, FOLDER | invalid_files), database
        )
        assert counts == RowCounts(read=14, quarantined=1, duplicate=7, published=6)
    assert collect_rows(database.scan("quarantined_rows")) == [
        (
            "in/rows.xlsx",
            3,
            "1",
            "Alfa",
            "1",
            None,
            "2019-02-30",
            "1.5",
            "linha is missing",
        )
    ]
    reasons = {
        path: reason[:14]
        for path, reason in collect_rows(database.scan("quarantined_files"))
    }
    assert reasons == {
        "in/header.xlsx": "unexpected hea",
        "in/empty.xlsx": "not a readable",
    }


def test_unvalidated_merge_exports_each_folder_and_lists_skipped_files(
    spark, database, odd_dir
):
    workbook_merge_export(spark, odd_dir, database)
    assert (
        len(list(local_path(database.export("merged_workbooks").uri).glob("folder=*")))
        == 5
    )
    skipped_paths = [
        f"incoming/{name}.xlsx"
        for name in ("no bytes", "cut off", "other archive", "torn sheet")
    ]
    assert_same_rows(database.scan("skipped_files").select("path"), zip(skipped_paths))


def test_csv_load_reports_first_invalid_record_per_rejected_file(
    spark, database, odd_dir
):
    sales_csv_load(spark, odd_dir, database)
    rejects = [
        ("sales/2.csv", "record 2: id_marca is invalid"),
        ("sales/4.csv", "record 1: id_marca is invalid"),
    ]
    assert_same_rows(database.scan("staged_sales_rejects"), rejects)


def test_reports_are_written_only_if_totals_reconcile(spark, database, odd_dir):
    sales_df = merged_sales(spark, odd_dir)
    with pytest.raises(TotalsMismatchError):
        write_reports(
            build_rollup(sales_df).filter("NOT (report = 'month' AND mes = 1)"),
            database,
        )
    assert not database.snapshots()
    sales_rollup_tables(spark, odd_dir, database)
    totals = {
        database.scan(f"report_{report.name}").agg(F.sum("vendas")).first()[0]
        for report in REPORTS
    }
    assert totals == {sales_df.agg(F.sum("qtd_venda")).first()[0]}
