"""Streaming jobs that maintain podcast tables from API responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.dates import hour_start
from shelfcast.functions.json_values import allow_duplicate_keys
from shelfcast.functions.text import mentions
from shelfcast.functions.values import first_error_message
from shelfcast.operators.relational import latest_per_key, union_by_name
from shelfcast.operators.sizing import spread
from shelfcast.plans.podcasts.mentions import KEYWORD_SPELLINGS
from shelfcast.schemas import INTEGER, ORDINAL, SHOW, TEXT, TIMESTAMP, record
from shelfcast.sinks.catalog import Database
from shelfcast.sinks.scratch import materialized
from shelfcast.sources.landing import stream_table
from shelfcast.sources.responses import (
    EPISODES,
    SHOWS,
    STATUSES,
    truncate_page,
    classify_responses,
    failure_reason,
    flatten_items,
    is_ok,
    parse_responses,
)
from shelfcast.streaming.runner import (
    append_batch_once,
    create_keyed_table,
    start,
    upsert_into,
)

MENTION_ALERTS = "mention_alerts"
LATEST_SHOWS = "latest_shows"
RESPONSE_HEALTH = "response_health"

_ALERT = record(
    show_id=TEXT,
    id=TEXT,
    first_run_at=TIMESTAMP,
    last_run_at=TIMESTAMP,
    n_responses=INTEGER,
)
_ENTRY_ORIGIN = record(run_at=TIMESTAMP, response_id=INTEGER, item_no=ORDINAL)
_REJECTED_ENTRY = record(_ENTRY_ORIGIN, reason=TEXT, batch_no=ORDINAL)

_ALERTS_SQL = """
SELECT show_id, id, min(first_run_at) AS first_run_at, max(last_run_at) AS last_run_at, sum(n_responses) AS n_responses
FROM {changes}
GROUP BY show_id, id
"""
_LATEST_SHOWS_SQL = """
SELECT id, name, description, total_episodes, run_at, response_id, item_no
FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY run_at DESC, response_id DESC, item_no DESC) AS age
    FROM {changes}
)
WHERE age = 1
"""


def watch_mentions(
    responses: DataFrame,
    database: Database,
    interval: str | None = None,
    spellings: Sequence[str] = KEYWORD_SPELLINGS,
) -> StreamingQuery:
    """Maintain ``mention_alerts``, with one row per show and episode that has ever mentioned the keyword."""
    allow_duplicate_keys(database.spark)
    alerts = create_keyed_table(database, MENTION_ALERTS, _ALERT, _ALERTS_SQL)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = parse_responses(spread(batch_df, "response_id"), EPISODES).filter(
            is_ok()
        )
        items = flatten_items(parsed, record(id=TEXT, description=TEXT))
        matches = items.filter(
            F.col("id").isNotNull() & mentions("description", spellings)
        )
        # Each response belongs to exactly one batch, so distinct response counts are additive across batches.
        stats = matches.groupBy("show_id", "id").agg(
            F.min("run_at"), F.max("run_at"), F.count_distinct("response_id")
        )
        append_batch_once(alerts, stats.toDF(*_ALERT.names), batch_id)

    return start(
        responses, database, "watch_mentions", [alerts.table], process_batch, interval
    )


def follow_shows(
    responses: DataFrame, database: Database, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``latest_shows``, with the latest valid record for each show across all searches.

    Failed responses and invalid records are written to ``rejected_shows`` with the rejection reason.
    """
    shows = create_keyed_table(
        database, LATEST_SHOWS, record(SHOW, _ENTRY_ORIGIN), _LATEST_SHOWS_SQL
    )
    rejects = database.ensure_table(
        "rejected_shows", _REJECTED_ENTRY, partition_by=["batch_no"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = truncate_page(
            parse_responses(spread(batch_df, "response_id"), SHOWS), SHOWS.page_size
        )
        items = flatten_items(
            parsed.withColumn("items", F.when(is_ok(), F.col("items"))),
            SHOW,
            keep_itemless=True,
        )
        reason = F.coalesce(failure_reason(), first_error_message(SHOW)).alias("reason")
        with materialized(
            items.select(*SHOW.names, *_ENTRY_ORIGIN.names, reason)
        ) as entries:
            rejects.overwrite_partitions(
                entries.dropna(subset="reason").withColumn("batch_no", F.lit(batch_id))
            )
            valid = entries.filter(F.isnull("reason")).drop("reason")
            append_batch_once(
                shows, latest_per_key(valid, ["id"], _ENTRY_ORIGIN.names), batch_id
            )

    return start(
        responses,
        database,
        "follow_shows",
        [rejects, shows.table],
        process_batch,
        interval,
    )


def follow_health(
    show_responses: DataFrame,
    episode_responses: DataFrame,
    database: Database,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain hourly counts by status in ``response_health``. The state store holds one row per feed and hour."""
    classified = union_by_name(
        classify_responses(stream, feed).select(
            F.lit(feed.name).alias("feed"), "run_at", "status", "n_items"
        )
        for feed, stream in ((SHOWS, show_responses), (EPISODES, episode_responses))
    )
    status_counts = [
        F.count_if(F.col("status") == status).alias(f"n_{status}")
        for status in STATUSES
    ]
    hourly_counts = (
        classified.groupBy("feed", hour_start("run_at").alias("hour_start"))
        .agg(*status_counts, F.sum("n_items").alias("n_items"))
        .withColumn("year", F.year("hour_start"))
    )
    health_table = database.ensure_table(
        RESPONSE_HEALTH, hourly_counts.schema.toNullable(), partition_by=["year"]
    )

    def process_batch(updated_counts: DataFrame, _: int) -> None:
        upsert_into(health_table, updated_counts, ["feed", "hour_start"])

    return start(
        hourly_counts,
        database,
        "follow_health",
        [health_table],
        process_batch,
        interval,
    )


def stream_episode_mentions(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream landed episode responses into the keyword alerts table and return it."""
    database = database or Database.scratch(spark, "podcasts")
    watch_mentions(
        stream_table(spark, data_dir, EPISODES.table), database, interval
    ).awaitTermination()
    return database.scan(MENTION_ALERTS)


def stream_shows_latest(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream landed search responses into a table of the latest record per show and return it."""
    database = database or Database.scratch(spark, "podcasts")
    follow_shows(
        stream_table(spark, data_dir, SHOWS.table), database, interval
    ).awaitTermination()
    return database.scan(LATEST_SHOWS).drop("item_no")


def stream_response_health(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream responses from both feeds and return hourly counts of successful and failed API calls."""
    database = database or Database.scratch(spark, "podcasts")
    shows, episodes = (
        stream_table(spark, data_dir, feed.table) for feed in (SHOWS, EPISODES)
    )
    follow_health(shows, episodes, database, interval).awaitTermination()
    return database.scan(RESPONSE_HEALTH).drop("year")
