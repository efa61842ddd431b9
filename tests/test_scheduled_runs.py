"""Test jobs that run repeatedly against the same location, as they do under a scheduler."""

import uuid
from datetime import date, timedelta

import pytest

from shelfcast.cli import main
from shelfcast.functions.text import Regex
from shelfcast.plans import staged
from shelfcast.plans.podcasts.refresh import refresh_and_read_back
from shelfcast.plans.workbooks.refresh import refresh_sales_folder
from shelfcast.sources.responses import EPISODES
from tests.support.landing import create_landing_df
from tests.support.odd_tables import START, episode, listing_body
from tests.support.rows import assert_same_rows
from tests.support.xlsx import HEADER, workbook

SHOW_FILES = {
    "_first.csv": "id,name,description,total_episodes\na,b,c,1\na,b,c,1.0\n",
    "old/.no suffix": 'header\r\na,b,"two\nlines",2',
    "bad.csv": "header\na,b,c,1\na,b,c,1.5\na,b\n",
    "header.csv": "header\n\n",
    "nothing.csv": "",
}


@pytest.fixture
def show_folder(tmp_path):
    for name, content in SHOW_FILES.items():
        (tmp_path / "shows" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "shows" / name).write_bytes(content.encode())
    return str(tmp_path / "shows")


def test_loading_folder_twice_reports_each_file_once(spark, show_folder, tmp_path):
    db_name = f"test_{uuid.uuid4().hex}"
    for _ in range(2):
        assert (
            main(
                [
                    "load",
                    "--shows",
                    show_folder,
                    "--output",
                    str(tmp_path / "out"),
                    "--database",
                    db_name,
                ]
            )
            == 0
        )
    assert_same_rows(
        spark.table(f"{db_name}.staged_load_report").drop("feed"),
        [
            ("_first.csv", "loaded", 2, 0, None, 2),
            ("old/.no suffix", "loaded", 1, 0, None, 1),
            ("bad.csv", "rejected", 3, 2, 2, 0),
            ("header.csv", "empty", 0, 0, None, 0),
            ("nothing.csv", "empty", 0, 0, None, 0),
        ],
    )
    [(path, reason)] = spark.table(f"{db_name}.staged_shows_rejects").collect()
    assert path == "bad.csv" and reason.startswith("record 2:")


def test_load_fails_on_row_count_mismatch(database, show_folder, monkeypatch):
    original_publish = staged._publish_faultless_files
    monkeypatch.setattr(
        staged,
        "_publish_faultless_files",
        lambda *args: original_publish(*args).distinct(),
    )
    with pytest.raises(
        Exception, match="_first.csv has 1 rows in the table instead of 2"
    ):
        staged.load_staged_folders({"shows": show_folder}, database)


def test_refresh_discovers_new_files_and_preserves_outputs_on_failure(
    database, tmp_path, caplog
):
    assert refresh_sales_folder(str(tmp_path), database) == (0, False, 0, 0, 0, 0)
    (tmp_path / "archive").mkdir()
    (tmp_path / "archive/broken.xlsx").touch()
    (tmp_path / "_a.xlsx").write_bytes(
        workbook([HEADER, (1, "Alfa", 1, "Creme", date(2020, 1, 31), 3)])
    )
    assert refresh_sales_folder(str(tmp_path), database) == (1, True, 1, 3, 1, 3)
    (tmp_path / ".b.xlsx").touch()
    assert refresh_sales_folder(str(tmp_path), database) == (2, False, 1, 3, 1, 3)
    assert ".b.xlsx" in caplog.text


def test_api_outage_leaves_table_unchanged_and_next_run_recovers(spark, database):
    def run_refresh(hour, body):
        responses_df = create_landing_df(
            spark,
            EPISODES.table,
            [(hour, "s1", START + timedelta(hours=hour), 0, body)],
        )
        return refresh_and_read_back(
            responses_df, EPISODES, database, [Regex("chá([^a-z]|$)")]
        )

    # The lowercase dotless ı is outside a-z, even though its uppercase form is I.
    episodes = [
        episode(n, description=text)
        for n, text in enumerate(["CHÁ!", "chávena", "cháı"])
    ]
    assert run_refresh(0, listing_body(*episodes)) == (1, 0, True, 3, 3, 2)
    files_before = database.scan(EPISODES.name).inputFiles()
    assert run_refresh(1, '{"error": {"status": 503}}') == (1, 1, False, 3, 3, 2)
    assert database.scan(EPISODES.name).inputFiles() == files_before
    assert run_refresh(2, listing_body(episodes[1])) == (1, 0, True, 1, 1, 0)
