"""Test that the hourly refresh isolates job failures and reports which jobs need a rerun."""

import uuid

import pytest

from shelfcast.plans.hourly import summarise_published_objects, refresh_all
from tests.support.landing import write_landing
from tests.support.odd_tables import START, episode, listing_body, search_body, show
from tests.support.rows import assert_same_rows, collect_rows

SEARCH = search_body(show(1))
LISTING = listing_body(episode(1, description="café"), episode(2, description="chá"))
EXPIRED_RESPONSE = '{"error": {"status": 401, "message": "expired"}}'


@pytest.fixture
def refresh(spark, tmp_path):
    """Return a helper that appends landing rows and refreshes the given feeds into a fixed output location."""
    prefix = f"test_{uuid.uuid4().hex}_"

    def land_and_refresh(*feeds, keyword="café", **tables):
        landing = write_landing(tmp_path / "in", **tables)
        return refresh_all(
            spark, landing, str(tmp_path), [keyword], feeds=feeds, prefix=prefix
        )

    return land_and_refresh


def test_invalid_sales_location_does_not_block_shows_refresh(spark, refresh, tmp_path):
    (tmp_path / "sales").write_text("a file where the database belongs")
    sales, shows = refresh(
        "sales", "shows", workbook_files=[], show_responses=[(1, "a", START, SEARCH)]
    )
    assert sales.problem and not shows.problem
    assert {
        row[1]
        for row in collect_rows(summarise_published_objects(spark, [sales, shows]))
        if row[3]
    } == {"shows"}


@pytest.mark.parametrize(
    ("bodies", "targets", "problem"),
    [
        ([], None, "holds no response"),
        ([EXPIRED_RESPONSE, EXPIRED_RESPONSE], (2, 2), "every target failed"),
    ],
)
def test_feed_fails_without_valid_responses(refresh, bodies, targets, problem):
    [shows] = refresh(
        "shows",
        show_responses=[(n, str(n), START, body) for n, body in enumerate(bodies)],
    )
    assert shows.targets == targets and problem in shows.problem


def test_refresh_with_some_failed_targets_is_idempotent(spark, refresh):
    for new_responses in (
        [(1, "a", START, SEARCH), (2, "b", START, EXPIRED_RESPONSE)],
        [],
    ):
        [shows] = refresh("shows", show_responses=new_responses)
        assert (shows.targets, shows.problem) == ((2, 1), None)
        assert_same_rows(
            summarise_published_objects(spark, [shows]),
            [("shows", "shows", "table", 1)],
        )


def test_keyword_change_is_rejected_until_view_is_dropped(spark, refresh):
    [first_result] = refresh(
        "episodes", episode_responses=[(1, "s1", START, 0, LISTING)]
    )
    assert "watches another keyword" in refresh("episodes", keyword="chá")[0].problem
    spark.sql(f"DROP VIEW {first_result.database.qualified('episode_mentions')}")
    assert not refresh("episodes", keyword="chá")[0].problem
    assert_same_rows(
        first_result.database.scan("episode_mentions").select("id"), [("e2",)]
    )
