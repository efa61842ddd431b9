"""The landing zone: a folder with one Parquet table, ``<name>.parquet``, per input type.

A table may be a single file or a folder of files. Timestamps are in UTC. Batch jobs can use a folder of raw
files, as described in :mod:`shelfcast.sources.folders`, in place of a table of files or responses.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType

from shelfcast.schemas import (
    EPISODE,
    INTEGER,
    ORDINAL,
    SALE,
    SHOW,
    TEXT,
    TIMESTAMP,
    record,
)
from shelfcast.sinks.files import Folder
from shelfcast.sources.folders import FOLDER_SCANS, read_folder

LANDING_SCHEMAS = {
    # The sales folder, one row per file. Paths are unique and relative to the folder.
    "workbook_files": record(path=TEXT, modified_at=TIMESTAMP, content=BinaryType()),
    # CSV files staged for loading. The feed (sales, shows or episodes) determines the schema.
    "staged_files": record(path=TEXT, feed=TEXT, staged_at=TIMESTAMP, content=TEXT),
    # Full history of delivered workbook rows. A delivery is one upload of one workbook.
    "sheet_rows": record(
        record(delivery_id=INTEGER, row_no=ORDINAL, received_at=TIMESTAMP), SALE
    ),
    # File change events: a delivery was written to a path (kind "put") or the path was deleted (kind "delete").
    "folder_events": record(
        event_id=INTEGER, path=TEXT, kind=TEXT, delivery_id=INTEGER, event_at=TIMESTAMP
    ),
    # Saved podcast API responses. Responses from the same run have the same run_at.
    "show_responses": record(
        response_id=INTEGER, search_term=TEXT, run_at=TIMESTAMP, body=TEXT
    ),
    "episode_responses": record(
        response_id=INTEGER,
        show_id=TEXT,
        run_at=TIMESTAMP,
        page_offset=ORDINAL,
        body=TEXT,
    ),
    # Shows and episodes loaded by earlier runs. Rows with the same id and loaded_at are duplicates.
    "show_rows": record(SHOW, loaded_at=TIMESTAMP),
    "episode_rows": record(EPISODE, show_id=TEXT, loaded_at=TIMESTAMP),
    # Tracked brand keywords: literal spellings that count as a brand mention.
    "brand_keywords": record(marca=TEXT, spelling=TEXT),
}


def table_uri(data_dir: str, name: str) -> str:
    """Return the URI of a landing table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landing table with its declared schema, falling back to the raw files in the folder ``name``."""
    if name in FOLDER_SCANS and Folder(spark, f"{data_dir}/{name}").exists():
        if not Folder(spark, table_uri(data_dir, name)).exists():
            return read_folder(spark, data_dir, name)
    return spark.read.schema(LANDING_SCHEMAS[name]).parquet(table_uri(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a landing table as a stream, with at most ``files_per_batch`` new files per micro-batch."""
    # Spark can stream a single file only through a glob pattern; the braces turn the name into one.
    pattern = table_uri(data_dir, "{" + name + "}")
    # By default, Spark ignores new files over a week older than the latest one, which could skip restored files.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return (
        spark.readStream.schema(LANDING_SCHEMAS[name])
        .options(**options)
        .parquet(pattern)
    )
