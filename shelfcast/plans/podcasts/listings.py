"""Completeness checks and change detection for each show's episode listing across runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.joins import lookup_join
from shelfcast.operators.ordering import RangePartitionedWindow
from shelfcast.schemas import TEXT, record
from shelfcast.sinks.scratch import materialize
from shelfcast.sources.responses import EPISODES, flatten_items, is_ok, parse_responses

_RUN_KEYS = ["show_id", "run_at"]


def compute_listing_completeness(responses: DataFrame) -> DataFrame:
    """Count each run's pages, distinct episodes on ok pages, and shortfall against the total reported by the API."""
    items = flatten_items(
        parse_responses(responses, EPISODES), record(id=TEXT), keep_itemless=True
    )
    runs = items.groupBy(*_RUN_KEYS).agg(
        F.count_distinct("page_offset").alias("n_pages"),
        F.count_distinct(F.when(is_ok(), F.col("page_offset"))).alias("ok_pages"),
        F.count_distinct(F.when(is_ok(), F.col("id"))).alias("fetched"),
        F.max(F.when(is_ok(), F.col("total"))).alias("announced"),
    )
    return runs.withColumn(
        "shortfall", F.col("announced") - F.least("announced", "fetched")
    )


def _comparison_struct(old_run_col: str, new_run_col: str, is_new: bool) -> Column:
    run_columns = F.col(new_run_col).alias("run_at"), F.col(old_run_col).alias(
        "previous_run_at"
    )
    return F.struct(*run_columns, F.lit(is_new).alias("is_new"))


def detect_listing_changes(responses: DataFrame) -> DataFrame:
    """Find the episodes ``added``, ``removed`` or ``edited`` between a show's consecutive runs.

    Runs with a failed page are skipped. An edit is a change of name or description, detected by
    comparing SHA-256 hashes to avoid shuffling the text.
    """
    item_schema = record(id=TEXT, name=TEXT, description=TEXT)
    items = flatten_items(
        parse_responses(responses, EPISODES), item_schema, keep_itemless=True
    )
    digest = F.unhex(F.sha2(F.to_json(F.struct("name", "description")), 256)).alias(
        "digest"
    )
    entry = F.struct("page_offset", "response_id", "item_no", digest).alias("entry")
    items = materialize(items.select(*_RUN_KEYS, is_ok().alias("ok"), "id", entry))

    ok_runs = (
        items.groupBy(*_RUN_KEYS)
        .agg(F.bool_and("ok").alias("ok"))
        .filter("ok")
        .drop("ok")
    )
    runs = materialize(
        RangePartitionedWindow.of(ok_runs, ["show_id"], "run_at").with_neighbours().rows
    )

    # Each item is compared twice: as the new value for its own run, and as the old value for the next run.
    comparisons = F.array(
        _comparison_struct("previous.run_at", "run_at", True),
        _comparison_struct("run_at", "next.run_at", False),
    )
    old, new = (
        F.min(F.when(F.col("is_new") == is_new, F.col("entry")))["digest"]
        for is_new in (False, True)
    )
    change_kind = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old != new, "edited")
    )
    return (
        lookup_join(items, runs, _RUN_KEYS)
        .select("show_id", "id", "entry", F.inline(comparisons))
        .dropna(subset=["id", "run_at", "previous_run_at"])
        .groupBy("show_id", "run_at", "id", "previous_run_at")
        .agg(change_kind.alias("change_kind"))
        .dropna(subset="change_kind")
    )


def episode_listing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of a show's episode listing each run fetched."""
    return compute_listing_completeness(EPISODES.read(spark, data_dir))


def episode_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the episodes added, removed or edited between consecutive fetches of a show."""
    return detect_listing_changes(EPISODES.read(spark, data_dir))
