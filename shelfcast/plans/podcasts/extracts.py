"""Extract rows from API responses with strict, lenient or no validation."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.json_values import get_path
from shelfcast.functions.values import first_error_message
from shelfcast.operators.checks import reject_invalid_rows
from shelfcast.plans.podcasts.mentions import KEYWORD
from shelfcast.schemas import EPISODE, SHOW, TEXT, record
from shelfcast.sinks.catalog import Database
from shelfcast.sinks.scratch import materialize
from shelfcast.sources.responses import (
    EMPTY,
    EPISODES,
    ERROR,
    MALFORMED,
    SHOWS,
    Feed,
    truncate_page,
    classify_responses,
    failure_reason,
    flatten_items,
    is_ok,
    union_feeds,
    parse_responses,
)

log = logging.getLogger(__name__)

# The API returns some release dates with only year or month precision. The lenient extract keeps them as strings.
_LENIENT_EPISODE = record(
    **{field.name: field.dataType for field in EPISODE} | {"release_date": TEXT}
)


def guard_error_response(classified: DataFrame, strict: bool = True) -> DataFrame:
    """Reject responses that are malformed or have an error key, reporting the API's message."""
    return reject_invalid_rows(
        classified,
        F.when(F.col("status").isin(MALFORMED, ERROR), failure_reason()),
        strict,
    )


def guard_empty_response(classified: DataFrame, strict: bool = True) -> DataFrame:
    """Reject responses that have no items."""
    return reject_invalid_rows(
        classified, F.when(F.col("status") == EMPTY, failure_reason()), strict
    )


def drop_failed_responses(classified: DataFrame) -> DataFrame:
    """Filter out malformed, error and empty responses."""
    return classified.filter(is_ok())


def validate_items(responses: DataFrame, feed: Feed, strict: bool) -> DataFrame:
    """Apply both response guards, then validate the items within the page size, keeping the response columns.

    Unless ``strict``, ``refusal`` holds the rejection reason or null, and a response without items yields one row.
    """
    parsed = guard_empty_response(
        guard_error_response(parse_responses(responses, feed), strict), strict
    )
    items = flatten_items(
        truncate_page(parsed, feed.page_size), feed.schema, keep_itemless=True
    )
    return reject_invalid_rows(
        items,
        F.concat(
            F.lit("item "), "item_no", F.lit(": "), first_error_message(feed.schema)
        ),
        strict,
    )


def extract_strictly(responses: DataFrame, feed: Feed) -> DataFrame:
    """Extract typed items from all responses. Evaluating the result fails on the first invalid response or item."""
    return validate_items(responses, feed, strict=True).select(*feed.schema.names)


def extract_episodes_leniently(
    responses: DataFrame, database: Database, keyword: str = KEYWORD
) -> DataFrame:
    """Extract items from responses with an item array and no non-null error; ``has_keyword`` flags exact mentions.

    Missing or invalid values become null. All other responses are listed in ``skipped_responses``.
    """
    has_error = (F.col("status") == ERROR) & ~F.is_variant_null(
        get_path(F.col("document"), "error")
    )
    parsed = parse_responses(responses, EPISODES).withColumn(
        "items", F.when(~has_error, F.col("items"))
    )
    parsed = parsed.withColumn(
        "reason", F.when(~is_ok() & F.isnull("items"), failure_reason())
    )
    items = flatten_items(parsed, _LENIENT_EPISODE, keep_itemless=True)
    items = materialize(
        items.select("response_id", "item_no", *EPISODE.names, "reason")
    )

    skipped = database.publish(
        "skipped_responses", items.select("response_id", "reason").dropna()
    )
    log.info("the lenient extract skipped %d responses", skipped.count())
    has_keyword = F.coalesce(F.col("description").contains(keyword), F.lit(False))
    return (
        items.dropna(subset="item_no")
        .drop("reason")
        .withColumn("has_keyword", has_keyword)
    )


def usable_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ok responses from both feeds with their item counts."""
    ok_responses = drop_failed_responses(
        union_feeds(spark, data_dir, classify_responses)
    )
    return ok_responses.select("feed", "response_id", "n_items")


def error_guard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all responses from both feeds, with a rejection reason for malformed and error responses."""
    validated = guard_error_response(
        union_feeds(spark, data_dir, classify_responses), strict=False
    )
    return validated.select(
        "feed", "response_id", "status", "n_items", "message", "refusal"
    )


def empty_guard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all responses from both feeds, with a rejection reason for empty responses."""
    validated = guard_empty_response(
        union_feeds(spark, data_dir, classify_responses), strict=False
    )
    return validated.select(
        "feed", "response_id", "status", "n_items", "message", "refusal"
    )


def search_page_sizes(
    spark: SparkSession, data_dir: str, page_size: int = SHOWS.page_size
) -> DataFrame:
    """Count the shows in each ok search response before and after truncating to ``page_size``."""
    truncated = truncate_page(
        drop_failed_responses(parse_responses(SHOWS.read(spark, data_dir), SHOWS)),
        page_size,
    )
    return truncated.select(
        "response_id", "search_term", "n_items", F.array_size("items").alias("n_kept")
    )


def shows_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the first 50 shows of each search response without validation; missing or invalid values are null."""
    parsed = truncate_page(
        parse_responses(SHOWS.read(spark, data_dir), SHOWS), SHOWS.page_size
    )
    return flatten_items(parsed, SHOW).select("response_id", "item_no", *SHOW.names)


def episodes_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the episodes of each ok listing page without validation; missing or invalid values are null."""
    parsed = drop_failed_responses(
        parse_responses(EPISODES.read(spark, data_dir), EPISODES)
    )
    return flatten_items(parsed, EPISODE).select(
        "response_id", "item_no", *EPISODE.names
    )


def episodes_lenient_extract(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Extract episodes from all usable responses, keeping partial release dates and flagging keyword mentions."""
    database = database or Database.scratch(spark, "podcasts")
    return extract_episodes_leniently(EPISODES.read(spark, data_dir), database)
