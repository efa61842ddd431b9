"""Persistent catalogue of shows and episodes, retaining records that a full refresh would drop."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.text import mentions
from shelfcast.functions.values import first_error_message
from shelfcast.operators.ordering import RangePartitionedWindow
from shelfcast.operators.relational import latest_per_key
from shelfcast.plans.podcasts.mentions import KEYWORD_SPELLINGS, get_latest_records
from shelfcast.schemas import EPISODE
from shelfcast.session import run_concurrently
from shelfcast.sinks.catalog import Database, Table
from shelfcast.sinks.scratch import materialize, materialized
from shelfcast.sources.landing import LANDING_SCHEMAS, read_table
from shelfcast.sources.responses import EPISODES, flatten_items, is_ok, parse_responses

_TRACKED_SHOW_COLUMNS = ("name", "description", "total_episodes")
_DURATION_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def ensure_episode_catalogue(database: Database) -> Table:
    """Create the catalogue table if it does not exist. It holds one row per episode ever loaded."""
    return database.ensure_table("episode_catalogue", LANDING_SCHEMAS["episode_rows"])


def upsert_episodes(responses: DataFrame, database: Database) -> DataFrame:
    """Atomically upsert valid items from ok responses into the catalogue and return the changes by ``id``.

    The ``outcome`` of an episode's latest item is "inserted" if its id is new, or "updated" if it is newer
    than the stored row and differs in more than ``loaded_at``. Invalid items go to ``rejected_episodes``.
    """
    table = ensure_episode_catalogue(database)
    columns = table.schema.names
    values = F.struct(*EPISODE.names, "show_id")
    existing = table.scan().select(
        "id", values.alias("stored"), F.col("loaded_at").alias("stored_at")
    )
    is_update = (F.col("loaded_at") > F.col("stored_at")) & (values != F.col("stored"))
    outcome = (
        F.when(F.isnull("stored_at"), "inserted")
        .when(is_update, "updated")
        .alias("outcome")
    )

    items = (
        flatten_items(parse_responses(responses, EPISODES).filter(is_ok()), EPISODE)
        .withColumnRenamed("run_at", "loaded_at")
        .select(
            *columns,
            "response_id",
            "item_no",
            first_error_message(EPISODE).alias("reason"),
        )
    )
    with materialized(items) as items:
        rejected = items.filter(F.col("reason").isNotNull()).select(
            "response_id", "item_no", "id", "reason"
        )
        latest = latest_per_key(
            items.filter(F.isnull("reason")),
            ["id"],
            ["loaded_at", "response_id", "item_no"],
        )
        upserts = (
            latest.join(existing, "id", "left")
            .select(*columns, outcome)
            .dropna(subset="outcome")
        )
        changes, _ = run_concurrently(
            database.spark,
            [
                lambda: materialize(upserts),
                lambda: database.publish("rejected_episodes", rejected),
            ],
        )
    if not changes.isEmpty():
        table.overwrite(
            table.scan()
            .join(changes, "id", "left_anti")
            .unionByName(changes.drop("outcome"))
        )
    return changes.select("id", "outcome")


def build_show_history(show_rows: DataFrame) -> DataFrame:
    """Build SCD Type 2 show history: consecutive unchanged loads form one version, valid until the next starts."""
    loads = RangePartitionedWindow.of(
        show_rows.distinct(), ["id"], "loaded_at"
    ).with_neighbours(*_TRACKED_SHOW_COLUMNS)
    is_new_version = ~F.struct(*_TRACKED_SHOW_COLUMNS).eqNullSafe(
        F.col("previous").dropFields("loaded_at")
    )
    versioned = loads.with_running_total("version_no", is_new_version.cast("int")).rows
    return versioned.groupBy(
        "id",
        F.col("version_no").cast("int").alias("version_no"),
        *_TRACKED_SHOW_COLUMNS,
    ).agg(
        F.min("loaded_at").alias("valid_from"),
        F.when(
            F.every(F.col("next.loaded_at").isNotNull()), F.max("next.loaded_at")
        ).alias("valid_to"),
        F.count("*").alias("n_loads"),
    )


def summarise_shows(
    show_rows: DataFrame,
    episode_rows: DataFrame,
    spellings: Sequence[str] = KEYWORD_SPELLINGS,
) -> DataFrame:
    """Summarise each show in either table: expected and stored episodes, mentions, duration and release dates."""
    shows = get_latest_records(show_rows).select(
        F.col("id").alias("show_id"), "name", "total_episodes"
    )
    # Search descriptions before deduplicating, so that a boolean flag is shuffled instead of the text.
    episodes = get_latest_records(
        episode_rows.withColumn("mentions", mentions("description", spellings))
    )
    episode_stats = episodes.groupBy("show_id").agg(
        F.count("*").alias("n_episodes"),
        F.count_if("mentions").alias("n_mentions"),
        F.sum("duration_ms").alias("duration_ms"),
        F.min("release_date").alias("first_release"),
        F.max("release_date").alias("last_release"),
    )
    n_missing = (F.col("total_episodes") - F.col("n_episodes")).alias("not_held")
    return (
        shows.join(episode_stats, "show_id", "full")
        .fillna(0, ["n_episodes", "n_mentions"])
        .select(
            *shows.columns,
            "n_episodes",
            n_missing,
            "n_mentions",
            "duration_ms",
            "first_release",
            "last_release",
        )
    )


def duration_quantiles(episode_rows: DataFrame) -> DataFrame:
    """Return the count and approximate quantiles of non-null durations per language (rank error at most 0.01%)."""
    estimates = F.percentile_approx(
        "duration_ms", list(_DURATION_QUANTILES.values()), accuracy=10_000
    )
    quantiles = [
        estimates[index].alias(name) for index, name in enumerate(_DURATION_QUANTILES)
    ]
    with_duration = get_latest_records(episode_rows).dropna(subset="duration_ms")
    return with_duration.groupBy("language").agg(
        F.count("*").alias("n_episodes"), *quantiles
    )


def episodes_upsert(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Seed a new catalogue from the stored episodes, upsert the fetched ones, and return each with its outcome."""
    database = database or Database.scratch(spark, "podcasts")
    catalogue = ensure_episode_catalogue(database)
    if not catalogue.has_files:
        catalogue.overwrite(
            get_latest_records(read_table(spark, data_dir, "episode_rows"))
        )
    changes = upsert_episodes(EPISODES.read(spark, data_dir), database)
    return catalogue.scan().join(changes, "id", "left").fillna("kept", ["outcome"])


def shows_history(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Publish and return the history of each show's name, description and episode count."""
    database = database or Database.scratch(spark, "podcasts")
    versions = build_show_history(read_table(spark, data_dir, "show_rows"))
    return database.publish("show_history", versions)


def show_catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each show's expected and stored episode counts, total duration and keyword mentions."""
    return summarise_shows(
        read_table(spark, data_dir, "show_rows"),
        read_table(spark, data_dir, "episode_rows"),
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 episode durations per language."""
    return duration_quantiles(read_table(spark, data_dir, "episode_rows"))


def episodes_csv_export(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Export the stored episodes as CSV and read them back. Lossless, except that empty strings become null."""
    database = database or Database.scratch(spark, "podcasts")
    export = database.export("episodes")
    export.write(read_table(spark, data_dir, "episode_rows").select(*EPISODE.names))
    return export.read(EPISODE)
