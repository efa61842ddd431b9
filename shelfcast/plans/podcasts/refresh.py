"""Refresh jobs for the show and episode tables.

A *target* is a search term or a show, and a *run* is all of its responses with the same ``run_at``.
A run succeeds if every response is ok and every item is valid. A successful run replaces all rows
for its target; a failed run leaves them unchanged.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.text import mentions
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.relational import union_by_name, with_group_aggregates
from shelfcast.operators.sizing import spread
from shelfcast.plans.podcasts.extracts import validate_items
from shelfcast.plans.podcasts.mentions import (
    KEYWORD_SPELLINGS,
    MENTIONS_VIEW,
    ensure_mentions_view,
)
from shelfcast.schemas import TEXT, TIMESTAMP, record
from shelfcast.session import run_concurrently
from shelfcast.sinks.catalog import Database, Table
from shelfcast.sinks.scratch import materialize, materialized
from shelfcast.sources.landing import read_table
from shelfcast.sources.responses import EPISODES, SHOWS, Feed, union_feeds

log = logging.getLogger(__name__)


class TargetCounts(NamedTuple):
    """Counts of targets with a run at least as recent as the published one, and of those whose latest run failed."""

    tried: int
    failed: int

    @property
    def succeeded(self) -> bool:
        """Whether any target's latest run succeeded. If none did, the API is down or the token has expired."""
        return self.failed < self.tried


class FeedRun(NamedTuple):
    """Result of one refresh, with the row counts of the table, its export and the mentions view, if any."""

    n_targets: int
    failed_targets: int
    succeeded: bool
    n_rows: int
    export_rows: int
    n_mentions: int | None


def _extract_typed_items(responses: DataFrame, feed: Feed) -> DataFrame:
    return validate_items(responses, feed, strict=False).select(
        feed.target, "run_at", *feed.schema.names, "refusal"
    )


def _summarise_runs(items: DataFrame, key_col: str) -> DataFrame:
    return items.groupBy(key_col, "run_at").agg(F.min("refusal").alias("reason"))


def run_outcomes(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per ``target`` and ``run_at``, with a ``failed`` flag."""
    runs = _summarise_runs(_extract_typed_items(responses, feed), feed.target)
    return runs.select(
        F.col(feed.target).alias("target"),
        "run_at",
        F.isnotnull("reason").alias("failed"),
    )


def _ensure_feed_table(database: Database, feed: Feed) -> Table:
    return database.ensure_table(
        feed.name, record(record(**{feed.target: TEXT}, run_at=TIMESTAMP), feed.schema)
    )


def _is_not_stale(timestamp_col: str) -> Column:
    return F.col(timestamp_col) >= F.coalesce("published_at", timestamp_col)


def _find_targets_to_refresh(items: DataFrame, table: Table, key_col: str) -> DataFrame:
    """Return the ``latest`` run, ``success_at`` and ``published_at`` of each target whose latest run is not stale."""
    runs = union_by_name(
        [
            _summarise_runs(items, key_col),
            table.scan().select(key_col, F.col("run_at").alias("published_at")),
        ]
    )
    targets = runs.groupBy(key_col).agg(
        F.max(F.struct("run_at", "reason")).alias("latest"),
        F.max(F.when(F.isnull("reason"), F.col("run_at"))).alias("success_at"),
        F.max("published_at").alias("published_at"),
    )
    return targets.filter(_is_not_stale("latest.run_at"))


def _refresh_feed(
    responses: DataFrame, feed: Feed, database: Database, table: Table
) -> TargetCounts:
    """Load each target's latest successful run into ``table`` and publish the failures.

    Response bodies are parsed once, in the tasks that read them. Selecting runs shuffles only their outcomes.
    If no run succeeded, such as during an outage, the published table and export are not rewritten.
    """
    key_col = feed.target
    with (
        materialized(
            _extract_typed_items(spread(responses, "response_id"), feed)
        ) as items,
        materialized(_find_targets_to_refresh(items, table, key_col)) as targets,
    ):

        def report_failures() -> TargetCounts:
            database.publish(
                f"{feed.name}_failures",
                targets.select(key_col, "latest.*").dropna(subset="reason"),
            )
            return TargetCounts(
                *targets.agg(F.count("*"), F.count("latest.reason")).first()
            )

        def load_table() -> None:
            runs_to_load = targets.filter(_is_not_stale("success_at")).select(
                key_col, F.col("success_at").alias("run_at")
            )
            if table.has_files and runs_to_load.isEmpty():
                return
            rows = lookup_join(
                items, runs_to_load, [key_col, "run_at"], "left_semi"
            ).drop("refusal")
            if table.has_files:
                rows = rows.unionByName(
                    lookup_join(table.scan(), runs_to_load, [key_col], "left_anti")
                )
            table.overwrite(rows, database.export(feed.name))

        counts, _ = run_concurrently(database.spark, [report_failures, load_table])
    log.info(
        "refreshed %s: of %d targets, %d failed their latest run; see %s_failures",
        table.name,
        *counts,
        feed.name,
    )
    return counts


def refresh_shows(responses: DataFrame, database: Database) -> TargetCounts:
    """Replace each search term's rows with those from its latest successful run.

    Publishes the ``shows`` table, its CSV export, and failure reasons in ``shows_failures``. A term keeps
    its published rows unless ``responses`` contains a successful run that is at least as recent.
    """
    return _refresh_feed(
        responses, SHOWS, database, _ensure_feed_table(database, SHOWS)
    )


def refresh_episodes(
    responses: DataFrame,
    database: Database,
    spellings: Sequence[str] = KEYWORD_SPELLINGS,
) -> TargetCounts:
    """Refresh each show's ``episodes`` as in :func:`refresh_shows`, and ensure the mentions view exists."""
    table = _ensure_feed_table(database, EPISODES)
    ensure_mentions_view(database, spellings)
    return _refresh_feed(responses, EPISODES, database, table)


def refresh_and_read_back(
    responses: DataFrame,
    feed: Feed,
    database: Database,
    spellings: Sequence[str] = KEYWORD_SPELLINGS,
) -> FeedRun:
    """Refresh either feed and count the published rows. A refresh with no responses is reported as unsuccessful."""
    has_view = feed == EPISODES
    counts = (
        refresh_episodes(responses, database, spellings)
        if has_view
        else refresh_shows(responses, database)
    )
    table = database.scan(feed.name)
    export = database.scan_export(feed.name)
    n_mentions = database.scan(MENTIONS_VIEW).count() if has_view else None
    return FeedRun(*counts, counts.succeeded, table.count(), export.count(), n_mentions)


def compute_staleness(runs: DataFrame) -> DataFrame:
    """Count each target's failed runs, both in total and since its last success.

    ``runs`` has one ``(feed, target, run_at, failed)`` row per run.
    """
    is_failed = F.col("failed")
    last_success = (F.max, F.when(~is_failed, F.col("run_at")))
    enriched = with_group_aggregates(
        materialize(runs), ["feed", "target"], ["run_at"], last_success_at=last_success
    )
    return enriched.groupBy("feed", "target").agg(
        F.count("*").alias("n_runs"),
        F.count_if(is_failed).alias("failed_runs"),
        F.max("run_at").alias("last_run_at"),
        F.max("last_success_at").alias("last_success_at"),
        F.count_if(
            F.isnull("last_success_at") | (F.col("run_at") > F.col("last_success_at"))
        ).alias("failures_since"),
    )


def shows_refresh(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Refresh the show table from the saved search responses and return it."""
    database = database or Database.scratch(spark, "podcasts")
    refresh_shows(read_table(spark, data_dir, SHOWS.table), database)
    return database.scan(SHOWS.name)


def episodes_refresh(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    spellings: Sequence[str] = KEYWORD_SPELLINGS,
) -> DataFrame:
    """Refresh the episode table from the saved listings and return it; ``in_view`` flags rows in the mentions view."""
    database = database or Database.scratch(spark, "podcasts")
    refresh_episodes(read_table(spark, data_dir, EPISODES.table), database, spellings)
    return database.scan(EPISODES.name).withColumn(
        "in_view", mentions("description", spellings)
    )


def snapshot_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report refresh failure counts and data freshness for each search term and show."""
    return compute_staleness(union_feeds(spark, data_dir, run_outcomes))
