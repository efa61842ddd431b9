"""Detect brand mentions in episodes. Only descriptions are searched, and they are never truncated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import year_month
from shelfcast.functions.text import matches, contains_any_sql
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.keywords import match_keywords
from shelfcast.operators.relational import latest_per_key
from shelfcast.plans.sales.merged import deduplicate_sales, aggregate_monthly_sales
from shelfcast.sinks.catalog import Database
from shelfcast.sources.landing import LANDING_SCHEMAS, read_table, table_uri

# The tracked brand name, with and without its accent.
KEYWORD = "Diário"
KEYWORD_SPELLINGS = (KEYWORD, "Diario")

EPISODES_TABLE = "episodes"
MENTIONS_VIEW = "episode_mentions"


def get_latest_records(df: DataFrame) -> DataFrame:
    """Return the most recently loaded record for each show or episode."""
    return latest_per_key(df, ["id"], ["loaded_at"])


def ensure_mentions_view(database: Database, spellings: Sequence[str]) -> None:
    """Create the view of episodes that mention any of ``spellings`` (case-insensitive) if it does not exist.

    Raises ``ValueError`` if the view exists with different spellings, since consumers may depend on them.
    """
    query = f"SELECT * FROM {database.qualified(EPISODES_TABLE)} WHERE {contains_any_sql('description', spellings)}"
    database.ensure_view(MENTIONS_VIEW, query)
    if database.view_text(MENTIONS_VIEW) != query:
        raise ValueError(
            f"{database.qualified(MENTIONS_VIEW)} watches another keyword; drop the view to change it"
        )


def find_watch_list_mentions(episode_rows: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return one row per tracked brand and episode whose latest description contains any spelling of the brand."""
    episodes = get_latest_records(episode_rows).select(
        "id", "show_id", "release_date", "description"
    )
    return match_keywords(episodes, "description", keywords, "marca")


def join_mentions_with_sales(
    sheet_rows: DataFrame, episode_rows: DataFrame, keywords: DataFrame
) -> DataFrame:
    """Full outer join each tracked brand's monthly units sold with the counts of episodes and shows mentioning it."""
    tracked_sales = lookup_join(
        sheet_rows, keywords.filter(F.col("spelling") != ""), ["marca"], "left_semi"
    )
    monthly_sales = aggregate_monthly_sales(
        deduplicate_sales(tracked_sales), "marca"
    ).drop("n_sales")
    monthly_mentions = (
        find_watch_list_mentions(episode_rows, keywords)
        .dropna(subset="release_date")
        .groupBy("marca", *year_month("release_date"))
        .agg(
            F.count("*").alias("n_episodes"),
            F.count_distinct("show_id").alias("n_shows"),
        )
    )
    return monthly_sales.join(monthly_mentions, ["marca", "ano", "mes"], "full").fillna(
        0, ["vendas", "n_episodes", "n_shows"]
    )


def episode_mentions(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    spellings: Sequence[str] = KEYWORD_SPELLINGS,
) -> DataFrame:
    """Publish and read the mentions view over the stored episodes, using an external table to avoid a copy."""
    database = database or Database.scratch(spark, "podcasts")
    database.ensure_external_table(
        EPISODES_TABLE,
        LANDING_SCHEMAS["episode_rows"],
        table_uri(data_dir, "episode_rows"),
    )
    ensure_mentions_view(database, spellings)
    return database.scan(MENTIONS_VIEW)


def episode_mentions_exact_case(
    spark: SparkSession, data_dir: str, text: str = KEYWORD
) -> DataFrame:
    """Return the stored episodes whose description contains ``text`` (case- and accent-sensitive)."""
    return read_table(spark, data_dir, "episode_rows").filter(
        F.col("description").contains(text)
    )


def episode_search(
    spark: SparkSession, data_dir: str, pattern: str = "di[áa]rio"
) -> DataFrame:
    """Return the stored episodes whose description matches the regex ``pattern`` (case-insensitive)."""
    return read_table(spark, data_dir, "episode_rows").filter(
        matches("description", pattern)
    )


def brand_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the episodes that mention each brand on the watch list."""
    keywords = read_table(spark, data_dir, "brand_keywords")
    return find_watch_list_mentions(
        read_table(spark, data_dir, "episode_rows"), keywords
    )


def mentions_vs_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly podcast mentions with monthly sales for each tracked brand."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("sheet_rows", "episode_rows", "brand_keywords")
    ]
    return join_mentions_with_sales(*tables)
