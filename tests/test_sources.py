import contextlib
import csv
import io
from datetime import date, datetime
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfcast.plans.podcasts.extracts import extract_strictly
from shelfcast.plans.podcasts.refresh import refresh_episodes
from shelfcast.plans.workbooks.refresh import RefreshError, refresh_sales
from shelfcast.schemas import EPISODE, TEXT, record
from shelfcast.sources.csv_files import parse_csv_files
from shelfcast.sources.folders import FOLDER_SCANS, read_folder
from shelfcast.sources.landing import LANDING_SCHEMAS, read_table
from shelfcast.sources.responses import (
    EPISODES,
    MAX_JSON_STRING_LENGTH,
    SHOWS,
    classify_responses,
)
from shelfcast.sources.workbooks import (
    decode_workbooks,
    find_invalid_workbooks,
    is_data_row,
    scan_xlsx,
    select_workbooks,
)
from tests.support.landing import create_landing_df, workbook_files
from tests.support.odd_tables import (
    START,
    episode,
    listing_body,
    random_texts,
    search_body,
    show,
)
from tests.support.rows import assert_same_rows, collect_rows
from tests.support.xlsx import (
    HEADER,
    RawCellXml,
    workbook,
    build_workbook_parts,
    zip_parts,
)

SALE_ROW = (1, "Alfa", 2, "Creme", date(2020, 2, 29), 3)


def write_files(root, files):
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)


def test_scan_reads_entire_large_sheet_and_skips_truncated_sheet(spark):
    sales = [(*SALE_ROW[:5], quantity) for quantity in range(12_000)]
    parts = build_workbook_parts([HEADER, *sales])
    truncated_parts = parts | {
        "xl/worksheets/sheet2.xml": parts["xl/worksheets/sheet2.xml"][:-5]
    }
    df = scan_xlsx(
        workbook_files(
            spark,
            {"long.xlsx": zip_parts(parts), "torn.xlsx": zip_parts(truncated_parts)},
        )
    )
    assert_same_rows(
        df, [("long.xlsx", row_no, *sale) for row_no, sale in enumerate(sales, start=2)]
    )


def test_scan_handles_strict_ooxml_and_uncommon_cell_encodings(spark):
    cells = [
        1,
        "a_x000D_b_x005F_x0041_",
        2,
        RawCellXml('t="b"><v>1</v>'),
        RawCellXml('t="d"><v>2020-02-29T00:00:00</v>'),
        3,
    ]
    strict_ooxml_parts = {
        name: text.replace(
            "schemas.openxmlformats.org/spreadsheetml/2006",
            "purl.oclc.org/ooxml/spreadsheetml",
        )
        for name, text in build_workbook_parts(
            [HEADER, cells, [*SALE_ROW[:4], 1e300, 3]]
        ).items()
    }
    df = scan_xlsx(
        workbook_files(spark, {"a.xlsx": zip_parts(strict_ooxml_parts)})
    ).drop("path", "row_no")
    assert collect_rows(df) == [
        (1, "a\rb_x0041_", 2, "TRUE", date(2020, 2, 29), 3),
        (*SALE_ROW[:4], None, 3),
    ]


def test_corrupt_workbooks_do_not_fail_scan(spark):
    # Fuzz the decoder with deliberately corrupted copies of a synthetic workbook.
    rng = Random(3)
    parts = build_workbook_parts([HEADER, SALE_ROW])
    files = {}
    for file_no in range(600):
        content = bytearray(zip_parts(parts))
        content[rng.randrange(len(content))] = rng.randrange(256)
        name = rng.choice(list(parts))
        offset = rng.randrange(len(parts[name]))
        text = (
            parts[name][:offset]
            + rng.choice(["", "9" * 12, "-", "x"])
            + parts[name][offset + 1 :]
        )
        files |= {
            f"byte {file_no}.xlsx": bytes(content),
            f"text {file_no}.xlsx": zip_parts(parts | {name: text}),
        }
    decoded_df = decode_workbooks(workbook_files(spark, files))
    assert {
        path
        for (path,) in collect_rows(decoded_df.filter(~is_data_row()).select("path"))
    } == set(files)
    assert find_invalid_workbooks(decoded_df).count() > len(files) / 2


def test_csv_parser_round_trips_random_text_from_python_csv_writer(spark):
    rng, files, expected = Random(9), [], []
    for file_no in range(300):
        records = [random_texts(rng, rng.choice([1, 2, 2, 2, 3])) for _ in range(5)]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerows(records)
        files.append(
            (str(file_no), buffer.getvalue().removesuffix(rng.choice(["", "\r\n"])))
        )
        for record_no, fields in enumerate(records[1:], start=1):
            expected.append(
                (
                    str(file_no),
                    record_no,
                    len(fields) == 2,
                    *[text or None for text in [*fields, ""][:2]],
                )
            )
    parsed_df = parse_csv_files(
        spark.createDataFrame(files, "path string, content string"),
        record(a=TEXT, b=TEXT),
    )
    assert_same_rows(parsed_df.drop("raw"), expected)


def test_csv_parsing_matches_with_and_without_repartitioning(spark, odd_dir):
    files_df = read_table(spark, odd_dir, "staged_files")
    repartitioned_df, baseline_df = (
        parse_csv_files(files_df, EPISODE, repartition).drop("raw")
        for repartition in (True, False)
    )
    assert_same_rows(repartitioned_df, baseline_df)


def test_strict_extract_keeps_duplicates_and_ignores_items_beyond_page_size(spark):
    responses_df = create_landing_df(
        spark, SHOWS.table, [(1, "data", START, search_body(*[show(1)] * 50, None))]
    )
    assert (
        collect_rows(extract_strictly(responses_df, SHOWS))
        == [("s1", "Show 1", "About data", 3)] * 50
    )


@pytest.mark.parametrize(
    ("body", "message"),
    [
        (listing_body(episode(2)), None),
        ('{"error": {"message": "expired"}}', "error response: expired"),
        (listing_body(episode(2), error=None), "error response"),
        ("<html>", "malformed response"),
        (listing_body(), "No shows found"),
        (listing_body(None), "id is missing"),
        (listing_body(episode(2, release_date="2020")), "release_date is invalid"),
    ],
)
def test_strict_extract_fails_on_any_invalid_response(spark, body, message):
    responses_df = create_landing_df(
        spark,
        EPISODES.table,
        [(1, "s", START, 0, listing_body(episode(1))), (2, "s", START, 20, body)],
    )
    with (
        pytest.raises(PySparkException, match=message)
        if message
        else contextlib.nullcontext()
    ):
        assert extract_strictly(responses_df, EPISODES).count() == 2


def test_workbooks_are_found_on_disk_by_suffix_and_folder(spark, tmp_path):
    paths = [
        "ação 1%.xlsx",
        "UPPER.XLSX",
        "old.csv",
        "incoming/b.xlsx",
        "incoming/deeper/c.xlsx",
        "incoming2/d.xlsx",
    ]
    write_files(
        tmp_path / "my files" / "workbook_files",
        dict.fromkeys(paths, workbook([HEADER, SALE_ROW])),
    )
    files_df = read_folder(spark, str(tmp_path / "my files"), "workbook_files")
    assert collect_rows(scan_xlsx(select_workbooks(files_df, ""))) == [
        ("ação 1%.xlsx", 2, *SALE_ROW)
    ]
    assert collect_rows(select_workbooks(files_df, "incoming").select("path")) == [
        ("incoming/b.xlsx",)
    ]


def test_response_and_staged_file_columns_are_derived_from_paths(spark, tmp_path):
    files = {
        "show_responses/20230102T090000_0_caf%C3%A9%2Fdados.json": b"{}",
        "episode_responses/2023/01/20230102T091500_20_s1@again.json": "é".encode(),
        "staged_files/shows/week 1/a.csv": b"id\n",
    }
    write_files(tmp_path, files)
    searches_df, listings_df, staged_df = (
        read_folder(spark, str(tmp_path), path.partition("/")[0]) for path in files
    )
    assert collect_rows(searches_df.drop("response_id")) == [
        ("café/dados", datetime(2023, 1, 2, 9), "{}")
    ]
    assert collect_rows(listings_df.drop("response_id")) == [
        ("s1", datetime(2023, 1, 2, 9, 15), 20, "é")
    ]
    assert collect_rows(staged_df.drop("staged_at")) == [
        ("shows/week 1/a.csv", "shows", "id\n")
    ]


def test_invalid_response_filename_raises(spark, tmp_path):
    write_files(tmp_path, {"show_responses/latest.json": b"{}"})
    with pytest.raises(
        PySparkException, match="not named like a saved response: latest.json"
    ):
        read_folder(spark, str(tmp_path), SHOWS.table).collect()


def test_read_folder_includes_empty_and_hidden_files(spark, database, tmp_path):
    content = workbook([HEADER, SALE_ROW])
    files = {
        "a.xlsx": content,
        "b.xlsx": b"",
        "_c.xlsx": content,
        ".d.xlsx": content,
        "_old/.more/[e]*.xlsx": content,
    }
    write_files(tmp_path / "workbook_files", files)
    files_df = read_folder(spark, str(tmp_path), "workbook_files")
    assert dict(collect_rows(files_df.select("path", "content"))) == files
    with pytest.raises(RefreshError, match="b.xlsx: not a readable workbook"):
        refresh_sales(files_df, database)


def test_empty_page_file_marks_run_as_failed(spark, database, tmp_path):
    pages = {
        "20230101T090000_0_s1.json": listing_body(episode(1), episode(2)).encode(),
        "20230101T100000_0_s1.json": listing_body(episode(3)).encode(),
        "20230101T100000_20_s1.json": b"",
    }
    write_files(tmp_path / EPISODES.table, pages)
    assert (
        refresh_episodes(
            read_table(spark, str(tmp_path), EPISODES.table), database
        ).failed
        == 1
    )
    assert_same_rows(database.scan("episodes").select("id"), [("e1",), ("e2",)])


@pytest.mark.parametrize("name", FOLDER_SCANS)
def test_empty_folder_returns_empty_df_with_landing_schema(spark, tmp_path, name):
    (tmp_path / name).mkdir()
    df = read_folder(spark, str(tmp_path), name)
    assert df.schema.toNullable() == LANDING_SCHEMAS[name] and df.isEmpty()


def test_string_exceeding_json_parser_limit_is_reported_as_too_large(spark):
    body = F.concat(
        F.lit('{"items": ["'),
        F.repeat(F.lit("a"), F.col("id").cast("int")),
        F.lit('"]}'),
    )
    bodies_df = spark.range(
        9, 2 * MAX_JSON_STRING_LENGTH, MAX_JSON_STRING_LENGTH
    ).select(body.alias("body"))
    classified_df = classify_responses(bodies_df, EPISODES).select("status", "message")
    assert_same_rows(
        classified_df, [("ok", None), ("malformed", "too large for the JSON parser")]
    )
