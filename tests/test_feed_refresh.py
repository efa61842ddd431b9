from datetime import timedelta

import pytest

from shelfcast.functions.text import Regex
from shelfcast.plans.podcasts.catalogue import episodes_upsert
from shelfcast.plans.podcasts.extracts import extract_episodes_leniently
from shelfcast.plans.podcasts.refresh import refresh_episodes, refresh_shows
from shelfcast.sources.responses import EPISODES, SHOWS
from tests.brute_force.responses import response_item_rejects
from tests.support.landing import create_landing_df
from tests.support.odd_tables import START, episode, listing_body, search_body, show
from tests.support.rows import assert_same_rows, collect_rows

EXPIRED_RESPONSE = '{"error": {"status": 401, "message": "expired"}}'


def create_search_responses(spark, *runs):
    rows = [
        (response_id, term, START + timedelta(hours=hour), body)
        for response_id, (term, hour, body) in enumerate(runs)
    ]
    return create_landing_df(spark, SHOWS.table, rows)


def pages(spark, *bodies):
    return create_landing_df(
        spark,
        EPISODES.table,
        [(page, "s1", START, 20 * page, body) for page, body in enumerate(bodies)],
    )


def test_search_term_is_overwritten_only_by_newer_successful_run(spark, database):
    terms = ("replaced", "failing", "invalid", "outdated", "absent")
    assert refresh_shows(
        create_search_responses(
            spark, *[(term, 5, search_body(show(1))) for term in terms]
        ),
        database,
    ) == (5, 0)
    next_batch_df = create_search_responses(
        spark,
        ("replaced", 6, search_body(show(2), show(2))),
        ("failing", 4, search_body(show(2))),
        ("failing", 6, EXPIRED_RESPONSE),
        ("invalid", 6, search_body(show(2), show(3, total_episodes=1.5))),
        ("outdated", 4, search_body(show(2))),
        ("new", 1, search_body(show(4))),
        ("new", 2, search_body()),
    )
    expected = (
        [("replaced", "s2")] * 2
        + [(term, "s1") for term in terms[1:]]
        + [("new", "s4")]
    )
    for _ in range(2):
        assert refresh_shows(next_batch_df, database) == (4, 3)
        assert_same_rows(database.scan("shows").select("search_term", "id"), expected)
    assert_same_rows(
        database.export("shows").read(database.scan("shows").schema),
        database.scan("shows"),
    )
    assert dict(collect_rows(database.scan("shows_failures").drop("run_at"))) == {
        "failing": "error response: expired",
        "invalid": "item 2: total_episodes is invalid",
        "new": "empty response: No shows found",
    }


@pytest.mark.parametrize("spellings", [["café", "cafe"], [Regex(r"\bcaf(é$|e)")]])
def test_mentions_view_matches_keyword_in_descriptions(spark, database, spellings):
    items = (
        episode(1, description="com CAFÉ"),
        episode(2, name="Café", description=""),
        episode(3, description="cafes"),
    )
    refresh_episodes(pages(spark, listing_body(*items)), database, spellings)
    assert_same_rows(database.scan("episode_mentions").select("id"), [("e1",), ("e3",)])


def test_lenient_extract_records_skipped_responses(spark, database):
    bodies = listing_body(episode(0), error=None), EXPIRED_RESPONSE, "<html>", "{}"
    assert extract_episodes_leniently(pages(spark, *bodies), database).count() == 1
    assert dict(collect_rows(database.scan("skipped_responses"))) == {
        1: "error response: expired",
        2: "malformed response",
        3: "empty response: No shows found",
    }


def test_upsert_is_idempotent_and_quarantines_invalid_items(spark, database, odd_dir):
    first_run_rows = collect_rows(episodes_upsert(spark, odd_dir, database))
    assert {row[-1] for row in first_run_rows} == {"inserted", "updated", "kept"}
    assert_same_rows(
        episodes_upsert(spark, odd_dir, database),
        [(*row[:-1], "kept") for row in first_run_rows],
    )
    expected_rejects = {
        reject[1:3]
        for reject in response_item_rejects(odd_dir)
        if reject[0] == "episodes"
    }
    assert_same_rows(
        database.scan("rejected_episodes").select("response_id", "item_no"),
        expected_rejects,
    )
