"""Validity intervals of each sale in the published table, reconstructed from the folder's change events.

A full refresh overwrites the table and loses its previous state. The history can reproduce any report as of
time ``t`` from the rows with ``valid_from <= t`` and a ``valid_to`` that is null or after ``t``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.joins import lookup_join
from shelfcast.operators.ordering import RangePartitionedWindow
from shelfcast.operators.periods import merge_periods
from shelfcast.operators.relational import latest_per_key
from shelfcast.plans.sales.merged import filter_complete_rows
from shelfcast.schemas import SALE
from shelfcast.sinks.catalog import Database
from shelfcast.sinks.scratch import materialize
from shelfcast.sources.landing import read_table

HISTORY_TABLE = "sales_history"


def build_delivery_intervals(events: DataFrame) -> DataFrame:
    """Return the contiguous intervals during which each delivery was active on at least one path.

    Among events with the same path and timestamp, the highest ``event_id`` takes precedence.
    """
    states = latest_per_key(events, ["path", "event_at"], ["event_id"])
    with_next = (
        RangePartitionedWindow.of(states, ["path"], "event_at").with_neighbours().rows
    )
    intervals = with_next.filter(
        (F.col("kind") == "put") & F.isnotnull("delivery_id")
    ).select(
        "delivery_id",
        F.col("event_at").alias("valid_from"),
        F.col("next.event_at").alias("valid_to"),
    )
    return merge_periods(intervals, ["delivery_id"]).drop("period_no")


def build_sale_intervals(events: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Return one row per complete sale and contiguous interval during which an active delivery contained it.

    Delivery intervals are merged before the join, so copies of a delivery on multiple paths cause no fan-out.
    """
    rows = filter_complete_rows(sheet_rows).select("delivery_id", *SALE.names)
    return merge_periods(
        lookup_join(
            rows, materialize(build_delivery_intervals(events)), ["delivery_id"]
        ),
        SALE.names,
    )


def sales_history(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Publish the validity intervals of each sale, so that past reports can be reproduced."""
    database = database or Database.scratch(spark, "sales")
    events, sheet_rows = (
        read_table(spark, data_dir, name) for name in ("folder_events", "sheet_rows")
    )
    return database.publish(HISTORY_TABLE, build_sale_intervals(events, sheet_rows))
