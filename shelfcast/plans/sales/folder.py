"""Point-in-time snapshots of the folder's sales, reconstructed from its change events.

A path's state is its latest event. If that is a ``put``, its delivery is *active*. A sale is in the
snapshot as long as any active delivery contains it.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import is_before
from shelfcast.operators.day_bitmaps import bitmap_difference, pack_days, unpack_days
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.relational import latest_per_key, union_by_name
from shelfcast.plans.sales.merged import filter_complete_rows
from shelfcast.schemas import SALE
from shelfcast.sinks.scratch import materialize
from shelfcast.sources.landing import read_table


def path_states(events: DataFrame) -> DataFrame:
    """Return the latest event for each path, regardless of arrival order."""
    return latest_per_key(events, ["path"], ["event_at", "event_id"])


def get_active_deliveries(states: DataFrame) -> DataFrame:
    """Return the ``delivery_id`` of each path whose latest event is a ``put``."""
    return states.filter(F.col("kind") == "put").select("delivery_id")


def snapshot_diff(events: DataFrame, sheet_rows: DataFrame, since: date) -> DataFrame:
    """Return the sales ``added`` to or ``removed`` from the folder by events on or after ``since``."""
    active = union_by_name(
        get_active_deliveries(path_states(event_log)).withColumns(
            {"in_old": F.lit(not is_new), "in_new": F.lit(is_new)}
        )
        for event_log, is_new in (
            (events.filter(is_before("event_at", since)), False),
            (events, True),
        )
    )
    deliveries = active.groupBy("delivery_id").agg(
        *[F.bool_or(name).alias(name) for name in ("in_old", "in_new")]
    )
    complete_rows = filter_complete_rows(sheet_rows).select("delivery_id", *SALE.names)
    snapshot_rows = lookup_join(complete_rows, materialize(deliveries), ["delivery_id"])
    bitmaps = pack_days(
        snapshot_rows,
        SALE.names,
        "data_venda",
        old=F.col("in_old"),
        new=F.col("in_new"),
    )
    diff_cols = [
        bitmap_difference("new", "old").alias("added"),
        bitmap_difference("old", "new").alias("removed"),
    ]
    changes = bitmaps.unpivot(SALE.names, diff_cols, "change_kind", "days")
    return unpack_days(changes, "data_venda", F.col("days")).drop("days")


def reconcile_events(events: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Find deliveries with rows but no ``put`` (``no_notice``) or the reverse (``no_rows``), with first-seen times."""
    put_events = (
        events.filter(F.col("kind") == "put")
        .select("delivery_id", "event_at", F.lit(True))
        .dropna()
    )
    received_rows = sheet_rows.select("delivery_id", "received_at", F.lit(False))
    mismatch_type = F.when(F.every("is_notice"), "no_rows").when(
        ~F.some("is_notice"), "no_notice"
    )
    return (
        put_events.union(received_rows)
        .toDF("delivery_id", "seen_at", "is_notice")
        .groupBy("delivery_id")
        .agg(mismatch_type.alias("problem"), F.min("seen_at").alias("first_seen_at"))
        .dropna(subset="problem")
    )


def sales_snapshot_diff(
    spark: SparkSession, data_dir: str, since: date = date(2023, 1, 1)
) -> DataFrame:
    """Report the sales that a refresh inserts and deletes after workbooks were added, replaced or removed."""
    return snapshot_diff(
        read_table(spark, data_dir, "folder_events"),
        read_table(spark, data_dir, "sheet_rows"),
        since,
    )


def unmatched_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries that a report built from folder events would omit because their event or rows are missing."""
    return reconcile_events(
        read_table(spark, data_dir, "folder_events"),
        read_table(spark, data_dir, "sheet_rows"),
    )
