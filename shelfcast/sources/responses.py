"""Classify saved podcast API responses by status and parse their items into typed rows."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.functions.json_values import (
    allow_duplicate_keys,
    get_path,
    is_well_formed,
    parse_object,
    quote_numbers,
    scalar_or_null,
)
from shelfcast.functions.values import render_sql_per_field, parse_fields, parse_value
from shelfcast.operators.relational import union_by_name, with_columns_once
from shelfcast.operators.sizing import spread
from shelfcast.schemas import EPISODE, INTEGER, SHOW, TEXT
from shelfcast.sources.landing import read_table

STATUSES = OK, EMPTY, ERROR, MALFORMED = "ok", "empty", "error", "malformed"

# Message reported for a response with no items, in both feeds.
EMPTY_MESSAGE = "No shows found"

# Spark's JSON parser rejects longer strings, so a larger body can be classified as malformed even if it is valid.
MAX_JSON_STRING_LENGTH = 20_000_000
OVERSIZED_MESSAGE = "too large for the JSON parser"


@dataclass(frozen=True)
class Feed:
    """Configuration for one API endpoint."""

    name: str
    table: str  # landing table that stores the responses
    target: str  # column that holds the request parameter
    items_path: str
    schema: StructType
    page_size: (
        int | None
    )  # maximum items to use per response, if the request sets a limit

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the feed's responses from the landing zone."""
        return spread(read_table(spark, data_dir, self.table), "response_id")


SHOWS = Feed(
    "shows", "show_responses", "search_term", "shows.items", SHOW, page_size=50
)
EPISODES = Feed(
    "episodes", "episode_responses", "show_id", "items", EPISODE, page_size=None
)


def union_feeds(
    spark: SparkSession,
    data_dir: str,
    transform: Callable[[DataFrame, Feed], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to each feed's responses and union the results, with a leading ``feed`` column."""
    return union_by_name(
        transform(feed.read(spark, data_dir), feed).select(
            F.lit(feed.name).alias("feed"), "*"
        )
        for feed in (SHOWS, EPISODES)
    )


def is_ok() -> Column:
    """Return whether a classified response is a JSON object with items and no error key."""
    return F.col("status") == OK


def classify_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    """Replace ``body`` with its parsed ``document``, ``status``, ``n_items`` and ``message``.

    Statuses in order of precedence: malformed (not a JSON object), error (has an ``error`` key,
    even if null), empty (no items), ok. ``n_items`` is 0 unless the status is ok.
    """
    allow_duplicate_keys(responses.sparkSession)
    document = F.col("document")
    status = F.col("status")
    # Casting to booleans yields one element per item without copying the items.
    n_items = F.coalesce(
        F.array_size(get_path(document, feed.items_path, "array<boolean>")), F.lit(0)
    )
    error_message = get_path(document, "error.message")
    has_message = (status == ERROR) & (F.schema_of_variant(error_message) == "STRING")
    return (
        with_columns_once(responses, {"document": parse_object(F.col("body"))})
        .withColumn("oversized", F.octet_length("body") > MAX_JSON_STRING_LENGTH)
        .withColumn(
            "status",
            F.when(~is_well_formed(document), MALFORMED)
            .when(get_path(document, "error").isNotNull(), ERROR)
            .when(n_items == 0, EMPTY)
            .otherwise(OK),
        )
        .withColumns(
            {
                "n_items": F.when(is_ok(), n_items).otherwise(0),
                "message": F.when(status == EMPTY, EMPTY_MESSAGE)
                .when(has_message, error_message.try_cast(TEXT))
                .when((status == MALFORMED) & F.col("oversized"), OVERSIZED_MESSAGE),
            }
        )
        .drop("body", "oversized")
    )


def parse_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    """Apply :func:`classify_responses`, then add ``items`` and the ``total`` reported by the API.

    ``items`` is null unless the body has an item array, which is extracted even if there is also an error key.
    """
    quoted_df = responses.withColumn(
        "body", quote_numbers(F.col("body"), [*feed.schema.names, "total"])
    )
    document = F.col("document")
    items = get_path(
        document,
        feed.items_path,
        f"array<struct<{render_sql_per_field(feed.schema, '`$name`: variant')}>>",
    )
    return (
        classify_responses(quoted_df, feed)
        .withColumns(
            {
                "items": F.when(is_well_formed(document), items),
                "total": get_path(document, "total", "string"),
            }
        )
        .withColumn("total", parse_value("total", INTEGER))
    )


def truncate_page(parsed_df: DataFrame, page_size: int | None) -> DataFrame:
    """Keep the first ``page_size`` items of each response, since the API may return more than requested."""
    return (
        parsed_df
        if page_size is None
        else parsed_df.withColumn("items", F.slice("items", 1, page_size))
    )


def flatten_items(
    parsed_df: DataFrame, schema: StructType, keep_itemless: bool = False
) -> DataFrame:
    """Explode ``items`` into one parsed row per item, with the response's columns and a 1-based ``item_no``.

    ``schema`` may be a subset of the feed's schema. All fields are null for an item that is not an object. With
    ``keep_itemless``, a response without items produces one row with a null ``item_no``.
    """
    response_cols = [
        name for name in parsed_df.columns if name not in ("document", "items")
    ]
    # Always use the outer explode: for a plain one, Spark infers a filter that extracts the items twice more.
    items_df = parsed_df.select(
        *response_cols, F.posexplode_outer("items").alias("position", "item")
    )
    if not keep_itemless:
        items_df = items_df.dropna(subset="position")

    raw = F.expr(
        f"struct({render_sql_per_field(schema, 'try_cast(item.`$name` AS STRING) AS `$name`')})"
    )
    text_fields = [field.name for field in schema if field.dataType == TEXT]
    typed_cols = parse_fields(schema) | {
        name: scalar_or_null(f"raw.`{name}`", f"item.`{name}`") for name in text_fields
    }
    typed_df = with_columns_once(with_columns_once(items_df, {"raw": raw}), typed_cols)
    return typed_df.select(
        *response_cols, (F.col("position") + 1).alias("item_no"), "raw", *schema.names
    )


def failure_reason() -> Column:
    """Return a classified response's failure reason, including any API message, or null if it is ok."""
    return F.when(
        ~is_ok(), F.concat_ws(": ", F.concat("status", F.lit(" response")), "message")
    )
