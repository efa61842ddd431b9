"""Podcast API health reports: failed calls, outages, schema violations and schema drift."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import hour_start
from shelfcast.functions.json_values import get_path, json_type
from shelfcast.functions.values import field_errors, is_complete
from shelfcast.sinks.scratch import materialize
from shelfcast.sources.responses import (
    ERROR,
    MALFORMED,
    Feed,
    classify_responses,
    flatten_items,
    is_ok,
    union_feeds,
    parse_responses,
)


def item_faults(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per missing or invalid field of each item in the ok responses."""
    items = flatten_items(parse_responses(responses, feed).filter(is_ok()), feed.schema)
    invalid_items = items.filter(~is_complete(feed.schema))
    return invalid_items.select(
        "response_id", "item_no", F.inline(field_errors(feed.schema))
    ).drop("raw_value")


def field_types(responses: DataFrame, feed: Feed) -> DataFrame:
    """Profile the items in ok responses by field name and JSON type, with counts and first and last run times."""
    items = get_path(F.col("document"), feed.items_path, "array<map<string, variant>>")
    return (
        classify_responses(responses, feed)
        .filter(is_ok())
        .select("run_at", F.explode(items).alias("item"))
        .select("run_at", F.explode("item").alias("field_name", "value"))
        .groupBy("field_name", json_type(F.col("value")).alias("json_type"))
        .agg(
            F.count("*").alias("n_items"),
            F.min("run_at").alias("first_run_at"),
            F.max("run_at").alias("last_run_at"),
        )
        .withColumn("declared", F.col("field_name").isin(feed.schema.names))
    )


def detect_outages(classified: DataFrame) -> DataFrame:
    """Find windows of consecutive hours with a failure rate above 50%, and each window's most frequent error.

    Malformed and error responses count as failures; empty ones do not. An hour without calls ends a window.
    """
    is_failed = F.col("status").isin(MALFORMED, ERROR)
    count_aggs = [F.sum(name).alias(name) for name in ("n_responses", "n_failures")]
    hourly_message_counts = materialize(
        classified.groupBy(
            hour_start("run_at").alias("hour"),
            F.when(is_failed, F.col("message")).alias("message"),
        ).agg(
            F.count("*").alias("n_responses"), F.count_if(is_failed).alias("n_failures")
        )
    )
    # The session window runs over at most one row per hour. A 90-minute gap merges only adjacent hours.
    outage_hours = (
        hourly_message_counts.groupBy("hour")
        .agg(*count_aggs)
        .filter(2 * F.col("n_failures") > F.col("n_responses"))
        .groupBy(F.session_window("hour", "90 minutes"))
        .agg(
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            F.collect_list("hour").alias("hours"),
        )
        .select("first_hour", "last_hour", F.explode("hours").alias("hour"))
    )
    message_sort_key = F.when(
        F.col("message").isNotNull(), F.struct(-F.col("n_failures"), "message")
    )
    return (
        hourly_message_counts.join(outage_hours, "hour")
        .groupBy("first_hour", "last_hour", "message")
        .agg(*count_aggs)
        .groupBy("first_hour", "last_hour")
        .agg(*count_aggs, F.min(message_sort_key)["message"].alias("top_message"))
    )


def retries(responses: DataFrame, feed: Feed, delay_minutes: int) -> DataFrame:
    """Count failed runs, retries after ``delay_minutes`` and successful retries per failure ``cause``.

    Here a run fails if any response is not ok. The cause is the alphabetically first failure status.
    """
    run_keys = [feed.target, "run_at"]
    cause = F.min(F.when(~is_ok(), F.col("status"))).alias("cause")
    runs = materialize(
        classify_responses(responses, feed).groupBy(*run_keys).agg(cause)
    )
    original_run_at = F.timestamp_add("MINUTE", F.lit(-delay_minutes), "run_at").alias(
        "run_at"
    )
    retry_runs = runs.select(
        feed.target, original_run_at, F.isnull("cause").alias("worked")
    )
    return (
        runs.dropna(subset="cause")
        .join(retry_runs, run_keys, "left")
        .groupBy("cause")
        .agg(
            F.count("*").alias("failed_runs"),
            F.count("worked").alias("retried"),
            F.count_if("worked").alias("recovered"),
        )
    )


def response_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and failure message that the refresh assigns to each saved response."""
    classified = union_feeds(spark, data_dir, classify_responses)
    return classified.select("feed", "response_id", "status", "n_items", "message")


def response_item_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every show and episode field in the responses that fails schema validation."""
    return union_feeds(spark, data_dir, item_faults)


def response_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report item fields and JSON types over time, to detect schema drift before it breaks a load."""
    return union_feeds(spark, data_dir, field_types)


def api_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outage windows in which most calls across both feeds failed, with the most frequent error."""
    return detect_outages(union_feeds(spark, data_dir, classify_responses))


def retry_outcomes(
    spark: SparkSession, data_dir: str, delay_minutes: int = 15
) -> DataFrame:
    """Report how often retries succeed per failure type, to show which failures are worth retrying."""
    return union_feeds(spark, data_dir, partial(retries, delay_minutes=delay_minutes))
