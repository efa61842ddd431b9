"""Reference implementations of the jobs that read API responses."""

import json
from dataclasses import dataclass
from datetime import datetime
from functools import cache
from itertools import pairwise

from tests.brute_force.files import sales_refresh
from tests.brute_force.values import EPISODE, SHOW, group_by, typed
from tests.support.landing import read_landed_rows

_FEED_SCHEMAS = {"shows": SHOW, "episodes": EPISODE}


class JsonNumber(str):
    """A JSON number preserved as its original text."""


_JSON_TYPES = {
    str: "string",
    JsonNumber: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


@dataclass
class Response:
    feed: str
    response_id: int
    target: str
    run_at: datetime
    page_offset: int
    body: dict

    @property
    def items(self) -> list:
        items = _get(
            self.body.get("shows") if self.feed == "shows" else self.body, "items"
        )
        return items if isinstance(items, list) else []

    @property
    def ok(self) -> bool:
        return bool(self.items) and "error" not in self.body

    @property
    def rows(self) -> list[tuple]:
        """The parsed items, limited to the first 50 for the shows feed."""
        return [
            _parse_item(item, _FEED_SCHEMAS[self.feed])
            for item in self.items[: 50 if self.feed == "shows" else None]
        ]


def _get(value: object, key: str) -> object:
    return value.get(key) if isinstance(value, dict) else None


def _parse_field(item: object, name: str, kind: type = str) -> object:
    raw = _get(item, name)
    if raw is None or isinstance(raw, list | dict):
        return None
    return typed(json.dumps(raw) if isinstance(raw, bool) else str(raw), kind)


def _parse_item(item: object, fields: dict) -> tuple:
    return tuple(_parse_field(item, name, kind) for name, kind in fields.items())


def _has_mention(description: str | None) -> bool:
    return any(
        spelling in (description or "").lower() for spelling in ("diário", "diario")
    )


def _parse_json_object(body: str | None) -> dict:
    try:
        value = json.loads(
            body or "", parse_int=JsonNumber, parse_float=JsonNumber, parse_constant=int
        )
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


@cache
def _responses(data_dir: str, feed: str) -> list[Response]:
    """Return a feed's responses, oldest first."""
    rows = sorted(
        read_landed_rows(data_dir, f"{feed[:-1]}_responses"),
        key=lambda row: (row.run_at, row.response_id),
    )
    return [
        Response(
            feed, *row[:3], getattr(row, "page_offset", 0), _parse_json_object(row.body)
        )
        for row in rows
    ]


def _ok_responses(data_dir: str, *feeds: str) -> list[Response]:
    return [
        response
        for feed in feeds
        for response in _responses(data_dir, feed)
        if response.ok
    ]


def group_runs_by_target(data_dir: str, feed: str) -> dict[str, list[list[Response]]]:
    """Group responses by target and then by run, oldest first."""
    by_target = group_by(_responses(data_dir, feed), lambda response: response.target)
    return {
        target: list(group_by(pages, lambda page: page.run_at).values())
        for target, pages in by_target.items()
    }


def succeeds(run: list[Response]) -> bool:
    return all(page.ok and all(None not in row for row in page.rows) for page in run)


def _refresh(data_dir: str, feed: str) -> list[tuple]:
    latest = [
        run
        for runs in group_runs_by_target(data_dir, feed).values()
        for run in list(filter(succeeds, runs))[-1:]
    ]
    return [
        (page.target, page.run_at, *row)
        for run in latest
        for page in run
        for row in page.rows
    ]


def shows_refresh(data_dir):
    return _refresh(data_dir, "shows")


def episodes_refresh(data_dir):
    return [(*row, _has_mention(row[4])) for row in _refresh(data_dir, "episodes")]


def refresh_all_feeds(data_dir):
    sales = sales_refresh(data_dir)
    episodes = episodes_refresh(data_dir)
    group_keys = [
        (brand, line, day.replace(day=1)) for _, brand, _, line, day, _ in sales
    ]
    return [
        ("sales", "sales", "table", len(sales)),
        ("sales", "sales_by_month", "view", len({month for _, _, month in group_keys})),
        (
            "sales",
            "sales_by_brand_line",
            "view",
            len({(brand, line) for brand, line, _ in group_keys}),
        ),
        (
            "sales",
            "sales_by_brand_month",
            "view",
            len({(brand, month) for brand, _, month in group_keys}),
        ),
        (
            "sales",
            "sales_by_line_month",
            "view",
            len({(line, month) for _, line, month in group_keys}),
        ),
        ("shows", "shows", "table", len(shows_refresh(data_dir))),
        ("episodes", "episodes", "table", len(episodes)),
        ("episodes", "episode_mentions", "view", sum(row[-1] for row in episodes)),
    ]


def snapshot_staleness(data_dir):
    for feed in _FEED_SCHEMAS:
        for target, runs in group_runs_by_target(data_dir, feed).items():
            times, successes = [run[0].run_at for run in runs], [
                run[0].run_at for run in runs if succeeds(run)
            ]
            last_success = max(successes, default=None)
            runs_since_success = sum(
                last_success is None or time > last_success for time in times
            )
            yield feed, target, len(times), len(times) - len(successes), max(
                times
            ), last_success, runs_since_success


def shows_flatten(data_dir):
    pages = _responses(data_dir, "shows")
    return [
        (page.response_id, item_no, *row)
        for page in pages
        for item_no, row in enumerate(page.rows, start=1)
    ]


def episodes_flatten(data_dir):
    pages = _ok_responses(data_dir, "episodes")
    return [
        (page.response_id, item_no, *row)
        for page in pages
        for item_no, row in enumerate(page.rows, start=1)
    ]


def episodes_lenient_extract(data_dir):
    for page in _responses(data_dir, "episodes"):
        for item_no, item in enumerate(
            page.items if page.body.get("error") is None else [], start=1
        ):
            row = _parse_item(item, EPISODE | {"release_date": str})
            yield page.response_id, item_no, *row, "Diário" in (row[2] or "")


def response_item_rejects(data_dir):
    for page in _ok_responses(data_dir, *_FEED_SCHEMAS):
        for item_no, item in enumerate(page.items, start=1):
            for name, kind in _FEED_SCHEMAS[page.feed].items():
                if _parse_field(item, name, kind) is None:
                    yield page.feed, page.response_id, item_no, name, (
                        "missing" if _get(item, name) is None else "invalid"
                    )


def response_field_drift(data_dir):
    seen = {}
    for page in _ok_responses(data_dir, *_FEED_SCHEMAS):
        for item in page.items:
            for name, value in item.items() if isinstance(item, dict) else ():
                seen.setdefault((page.feed, name, _JSON_TYPES[type(value)]), []).append(
                    page.run_at
                )
    return [
        (*key, len(times), min(times), max(times), key[1] in _FEED_SCHEMAS[key[0]])
        for key, times in seen.items()
    ]


def episode_listing_completeness(data_dir):
    for show_id, runs in group_runs_by_target(data_dir, "episodes").items():
        for run in runs:
            ok_pages = [page for page in run if page.ok]
            n_fetched = len({row[0] for page in ok_pages for row in page.rows} - {None})
            n_expected = max(
                {_parse_field(page.body, "total", int) for page in ok_pages} - {None},
                default=None,
            )
            n_missing = None if n_expected is None else max(n_expected - n_fetched, 0)
            n_pages, n_ok_pages = (
                len({page.page_offset for page in pages}) for pages in (run, ok_pages)
            )
            yield show_id, run[
                0
            ].run_at, n_pages, n_ok_pages, n_fetched, n_expected, n_missing


def episode_listing_changes(data_dir):
    def index_episodes(run: list[Response]) -> dict:
        rows = [
            row
            for page in sorted(run, key=lambda page: page.page_offset)
            for row in page.rows
        ]
        return {row[0]: row[1:3] for row in reversed(rows) if row[0] is not None}

    for show_id, runs in group_runs_by_target(data_dir, "episodes").items():
        for previous_run, current_run in pairwise(
            run for run in runs if all(page.ok for page in run)
        ):
            old = index_episodes(previous_run)
            new = index_episodes(current_run)
            for episode_id in old | new:
                if old.get(episode_id) != new.get(episode_id):
                    change_type = (
                        "added"
                        if episode_id not in old
                        else "removed" if episode_id not in new else "edited"
                    )
                    yield show_id, current_run[0].run_at, episode_id, previous_run[
                        0
                    ].run_at, change_type


def episodes_upsert(data_dir):
    table = {
        row.id: (*row, "kept")
        for row in sorted(
            read_landed_rows(data_dir, "episode_rows"), key=lambda row: row[-1]
        )
    }
    pages = _ok_responses(data_dir, "episodes")
    latest = {
        row[0]: (*row, page.target, page.run_at)
        for page in pages
        for row in page.rows
        if None not in row
    }
    for episode_id, row in latest.items():
        existing = table.get(episode_id)
        if not existing or (row[9] > existing[9] and row[:9] != existing[:9]):
            table[episode_id] = (*row, "updated" if existing else "inserted")
    return table.values()


def stream_episode_mentions(data_dir):
    mentions = {}
    for page in _ok_responses(data_dir, "episodes"):
        for row in page.rows:
            if row[0] is not None and _has_mention(row[2]):
                mentions.setdefault((page.target, row[0]), {})[
                    page.response_id
                ] = page.run_at
    return [
        (*key, min(times.values()), max(times.values()), len(times))
        for key, times in mentions.items()
    ]


def stream_shows_latest(data_dir):
    pages = _ok_responses(data_dir, "shows")
    valid = [
        (*row, page.run_at, page.response_id)
        for page in pages
        for row in page.rows
        if None not in row
    ]
    return {row[0]: row for row in valid}.values()
