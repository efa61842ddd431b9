import csv
import os
import re
import subprocess
import sys
import uuid
from datetime import date
from pathlib import Path

import pytest

import shelfcast
from shelfcast.cli import main
from tests.support.landing import write_landing
from tests.support.odd_tables import START, episode, listing_body, search_body, show
from tests.support.rows import local_path, collect_rows
from tests.support.xlsx import HEADER, workbook

WORKBOOK = workbook([HEADER, (1, "Alfa", 1, "Creme", date(2020, 1, 31), 3)])
SEARCH = search_body(show(1))
LISTING = listing_body(episode(1, description="CAFÉ"), episode(2))


@pytest.fixture
def prefix():
    return f"test_{uuid.uuid4().hex}_"


@pytest.fixture
def command(spark, tmp_path, prefix):
    return lambda *args: main(
        [*args, "--output", str(tmp_path / "out"), "--prefix", prefix]
    )


def test_failed_job_exits_nonzero_without_stopping_other_jobs(
    spark, tmp_path, command, prefix
):
    landing = write_landing(
        tmp_path / "in",
        workbook_files=[("bad.xlsx", START, b"")],
        episode_responses=[(1, "s1", START, 0, LISTING)],
    )
    assert command("refresh", "--input", landing, "--keyword", "café") == 1
    assert collect_rows(
        spark.table(f"{prefix}podcasts.episode_mentions").select("id")
    ) == [("e1",)]
    assert spark.table(f"{prefix}sales.sales_by_month").isEmpty()


def test_expired_token_exits_nonzero(tmp_path, command):
    landing = write_landing(
        tmp_path / "in", show_responses=[(1, "a", START, '{"error": {"status": 401}}')]
    )
    assert command("refresh", "--input", landing, "--feed", "shows") == 1


def test_refreshes_single_feed(spark, tmp_path, command, prefix):
    landing = write_landing(
        tmp_path / "in", workbook_files=[("a.xlsx", START, WORKBOOK)]
    )
    assert command("refresh", "--input", landing, "--feed", "sales") == 0
    assert collect_rows(spark.table(f"{prefix}sales.sales_by_month")) == [(1, 2020, 3)]


def test_resumes_from_output_published_by_previous_process(
    spark, tmp_path, command, prefix, capsys
):
    files = {
        "workbook_files/a.xlsx": WORKBOOK,
        "show_responses/20230101T000000_0_earlier.json": SEARCH.encode(),
        "episode_responses/20230101T000000_0_s1.json": LISTING.encode(),
    }
    for path, content in files.items():
        (tmp_path / path).parent.mkdir(parents=True)
        (tmp_path / path).write_bytes(content)
    # Make the package importable only on the driver, simulating a cluster whose executors lack it.
    script = f"import sys; sys.path.append({str(Path(shelfcast.__file__).parents[1])!r}); import shelfcast.__main__"
    args = [
        "refresh",
        "--loose-files",
        "--input",
        ".",
        "--output",
        "out",
        "--run-id",
        "first",
    ]
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    subprocess.run(
        [sys.executable, "-c", script, *args],
        cwd=tmp_path,
        env=env,
        check=True,
        timeout=600,
    )

    landing = write_landing(
        tmp_path / "in", show_responses=[(1, "later", START, SEARCH)]
    )
    assert (
        command("run", "shows_refresh", "--input", landing, "--database", "podcasts")
        == 0
    )
    assert sorted(
        collect_rows(spark.table(f"{prefix}podcasts.shows").select("search_term"))
    ) == [("earlier",), ("later",)]

    def locate_show_exports(*options):
        capsys.readouterr()
        command("locate", "--database", "podcasts", *options)
        return [
            local_path(uri)
            for uri in capsys.readouterr().out.split()
            if re.search("/export.*/shows", uri)
        ]

    [current], [superseded] = locate_show_exports(), locate_show_exports("--superseded")
    assert (
        current == tmp_path / "out/podcasts/exports/shows"
        and not superseded.is_relative_to(current.parent)
    )
    exported_rows = [
        row
        for file in current.rglob("*.csv")
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert sorted(row["search_term"] for row in exported_rows) == ["earlier", "later"]


def test_loads_csv_directory(spark, tmp_path, command, prefix):
    staging_dir = tmp_path / "in/staged_files/sales"
    staging_dir.mkdir(parents=True)
    (staging_dir / "_a.csv").write_text("header\n1,Alfa,1,Creme,2020-01-31,3\n")
    assert command("run", "sales_csv_load", "--input", str(tmp_path / "in")) == 0
    assert collect_rows(
        spark.table(f"{prefix}reports.staged_sales").select("path", "qtd_venda")
    ) == [("sales/_a.csv", 3)]


def test_report_applies_settings_and_writes_table_of_same_name(
    spark, odd_dir, command, prefix
):
    assert (
        command("run", "sales_first_rows", "--input", odd_dir, "--set", "count=2") == 0
    )
    assert spark.table(f"{prefix}reports.sales_first_rows").count() == 2


@pytest.mark.parametrize(
    ("setting", "message"),
    [("until=2020-01-01", "it has since"), ("since=May", "cannot set")],
)
def test_invalid_setting_exits_with_error_message(odd_dir, command, setting, message):
    with pytest.raises(SystemExit, match=message):
        command("run", "sales_snapshot_diff", "--input", odd_dir, "--set", setting)
