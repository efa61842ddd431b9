"""Load staged CSV files into typed tables, accepting or rejecting each file as a whole."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.json_values import typed_literal
from shelfcast.functions.values import first_error_message, parse_value
from shelfcast.operators.checks import fail_on
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.relational import union_by_name, with_columns_once
from shelfcast.schemas import BOOLEAN, DATE, EPISODE, INTEGER, SALE, SHOW
from shelfcast.session import run_concurrently
from shelfcast.sinks.catalog import Database
from shelfcast.sinks.scratch import materialize, materialized
from shelfcast.sources.csv_files import parse_csv_files, split_csv_files, unquote
from shelfcast.sources.folders import scan_text_files
from shelfcast.sources.landing import read_table

log = logging.getLogger(__name__)

FEED_SCHEMAS = {"sales": SALE, "shows": SHOW, "episodes": EPISODE}
LOAD_REPORT = "staged_load_report"


def _validate_records(files: DataFrame, feed: str, share_out: bool) -> DataFrame:
    schema = FEED_SCHEMAS[feed]
    error = (
        F.when(F.col("width_ok"), first_error_message(schema))
        .otherwise(f"expected {len(schema)} fields")
        .alias("fault")
    )
    return parse_csv_files(files, schema, share_out).select(
        "path", "record_no", *schema.names, error
    )


def _publish_faultless_files(
    records: DataFrame, feed: str, database: Database
) -> DataFrame:
    table = f"staged_{feed}"
    reason = F.min_by(
        F.format_string("record %d: %s", "record_no", "fault"), "record_no"
    ).alias("reason")
    rejects = database.publish(
        f"{table}_rejects",
        records.filter(F.isnotnull("fault")).groupBy("path").agg(reason),
    )
    loaded = database.publish(
        table,
        lookup_join(records, rejects, ["path"], "left_anti").drop("record_no", "fault"),
    )
    log.info(
        "loaded %s; rejected files are listed in %s_rejects",
        database.qualified(table),
        table,
    )
    return loaded


def load_staged(
    files: DataFrame, feed: str, database: Database, share_out: bool = False
) -> DataFrame:
    """Overwrite ``staged_<feed>`` with the records from the feed's valid files and return the table.

    One invalid record rejects its file; ``staged_<feed>_rejects`` lists the first per file. Duplicates are kept.
    """
    with materialized(
        _validate_records(files.filter(F.col("feed") == feed), feed, share_out)
    ) as records:
        return _publish_faultless_files(records, feed, database)


def _reconcile_row_counts(
    files: DataFrame, records: DataFrame, loaded: DataFrame, feed: str
) -> DataFrame:
    """Compare source and loaded row counts per file. A mismatch raises an error when its row is evaluated."""
    inputs = [
        files.select("path"),
        records,
        loaded.select("path", F.lit(True).alias("in_table")),
    ]
    count_exprs = {
        "n_records": F.count("record_no"),
        "bad_records": F.count("fault"),
        "first_bad_record": F.min(
            F.when(F.isnotnull("fault"), F.col("record_no"))
        ).cast(INTEGER),
        "loaded_rows": F.count("in_table"),
    }
    file_counts = (
        union_by_name(inputs)
        .groupBy("path")
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )
    status = (
        F.when(F.col("n_records") == 0, "empty")
        .when(F.col("bad_records") > 0, "rejected")
        .otherwise("loaded")
    )
    expected = F.when(F.col("bad_records") == 0, F.col("n_records")).otherwise(0)
    mismatch_message = F.format_string(
        "%s has %d rows in the table instead of %d", "path", "loaded_rows", expected
    )
    report = file_counts.select(
        "path", F.lit(feed).alias("feed"), status.alias("status"), *count_exprs
    )
    return fail_on(report, F.when(F.col("loaded_rows") != expected, mismatch_message))


def load_staged_folders(
    folders: Mapping[str, str], database: Database, share_out: bool = False
) -> DataFrame:
    """Load each feed from its folder as in :func:`load_staged`, then publish and return the load report.

    Every file is read once, regardless of name or size, and has a row in the report: ``empty`` if it has no
    records after the header, ``rejected`` if any is invalid, otherwise ``loaded``. The load is idempotent.
    """

    def load_feed(feed: str, uri: str) -> DataFrame:
        files = scan_text_files(database.spark, uri)
        with materialized(_validate_records(files, feed, share_out)) as records:
            return materialize(
                _reconcile_row_counts(
                    files,
                    records,
                    _publish_faultless_files(records, feed, database),
                    feed,
                )
            )

    reports = run_concurrently(
        database.spark, [partial(load_feed, feed, uri) for feed, uri in folders.items()]
    )
    return database.publish(LOAD_REPORT, union_by_name(reports))


def find_staged_errors(files: DataFrame) -> DataFrame:
    """Return one row per invalid field in any feed. A record with the wrong field count yields one ``*`` row."""
    feed_fields = {
        feed: [
            {"name": field.name, "kind": field.dataType.simpleString()}
            for field in schema
        ]
        for feed, schema in FEED_SCHEMAS.items()
    }
    declared = typed_literal(
        feed_fields, "map<string, array<struct<name: string, kind: string>>>"
    )[F.col("feed")]
    records = split_csv_files(
        files.filter(F.col("feed").isin(*FEED_SCHEMAS)).select(
            "path", "feed", "content"
        )
    )
    fields = F.posexplode_outer(
        F.when(F.size("fields") == F.size(declared), F.col("fields"))
    ).alias("place", "field")
    values = with_columns_once(
        records.select("path", "feed", "record_no", fields),
        {"declared": declared[F.col("place")], "raw_value": unquote("field")},
    )
    reason = F.when(F.isnull("place"), "width").when(F.isnull("raw_value"), "missing")
    for dtype in (INTEGER, DATE, BOOLEAN):
        is_invalid = (F.col("declared.kind") == dtype.simpleString()) & parse_value(
            "raw_value", dtype
        ).isNull()
        reason = reason.when(is_invalid, "invalid")
    name = F.coalesce("declared.name", F.lit("*")).alias("field_name")
    return values.select(
        "path", "feed", "record_no", name, reason.alias("reason"), "raw_value"
    ).dropna(subset="reason")


def sales_csv_load(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Load the staged sales files that pass validation."""
    database = database or Database.scratch(spark, "sales")
    return load_staged(read_table(spark, data_dir, "staged_files"), "sales", database)


def shows_csv_load(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Load the staged show files that pass validation."""
    database = database or Database.scratch(spark, "podcasts")
    return load_staged(read_table(spark, data_dir, "staged_files"), "shows", database)


def episodes_csv_load(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Load the staged episode files that pass validation, preserving multi-line descriptions."""
    database = database or Database.scratch(spark, "podcasts")
    return load_staged(
        read_table(spark, data_dir, "staged_files"), "episodes", database
    )


def staged_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value in the staged files that violates its feed's schema."""
    return find_staged_errors(read_table(spark, data_dir, "staged_files"))
