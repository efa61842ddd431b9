"""Readers that load raw file folders with the landing table schemas, so every job works on either source.

Expected layout under the root folder::

    workbook_files/<any path>
    staged_files/<feed>/<any path>
    show_responses/<any folders>/<run>_0_<search term>[@<tag>].json
    episode_responses/<any folders>/<run>_<page offset>_<show id>[@<tag>].json

Search terms and ids are URL-encoded, and ``<run>`` is the run's start time in UTC, e.g. ``20230101T090000``.

Spark's built-in readers skip zero-byte files and names that start with ``_`` or ``.``, but jobs need
those files too: an empty page must fail its run. Tasks therefore list and read files directly with PyArrow, which
supports mounted folders, HDFS and the common object stores.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.schemas import BOOLEAN, INTEGER, ORDINAL, TEXT, TIMESTAMP, record
from shelfcast.sinks.files import Folder
from shelfcast.sinks.scratch import materialize

_LISTING_SCHEMA = record(
    path=TEXT, is_folder=BOOLEAN, n_bytes=INTEGER, modified_at=TIMESTAMP
)
_BYTES_PER_TASK = 128 * 2**20
# Opening a file costs about as much as reading this many bytes.
_OPEN_COST_BYTES = 64 * 2**10


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, _, location = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )


def _list_folders(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = _resolve_filesystem(uri)
    for batch in batches:
        for folder in batch["path"].to_pylist():
            entries = file_system.get_file_info(
                FileSelector(f"{root}/{folder}".rstrip("/"))
            )
            columns = [
                [f"{folder}/{entry.base_name}".lstrip("/") for entry in entries],
                [entry.type == FileType.Directory for entry in entries],
                [entry.size for entry in entries],
                [entry.mtime_ns and entry.mtime_ns // 1000 for entry in entries],
            ]
            yield pa.record_batch(columns, schema=to_arrow_schema(_LISTING_SCHEMA))


def _list_files(spark: SparkSession, uri: str, subfolders: bool) -> DataFrame:
    """List the files in ``uri``, recursively if ``subfolders`` is set. Folders at each depth are listed in parallel."""
    folders_df = spark.sql("SELECT '' AS path")
    listings = []
    while not listings or (subfolders and not folders_df.isEmpty()):
        level_df = (
            folders_df.repartition(spark.sparkContext.defaultParallelism, "path")
            if listings
            else folders_df
        )
        listings.append(
            materialize(
                level_df.mapInArrow(partial(_list_folders, uri), _LISTING_SCHEMA)
            )
        )
        folders_df = listings[-1].filter("is_folder").select("path")
    return reduce(DataFrame.union, listings).filter(~F.col("is_folder"))


def _scan_files(
    spark: SparkSession, uri: str, suffix: str, subfolders: bool = True
) -> DataFrame:
    """Return ``path`` (relative to ``uri``), ``modified_at`` and ``content`` for files ending in ``suffix``.

    Files are read lazily: one is opened only if its content is used and it passes all filters on ``path``.
    """
    uri = Folder(spark, uri).uri

    @F.arrow_udf("binary")
    def read_content(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        file_system, root = _resolve_filesystem(uri)
        for paths in batches:
            for path in paths.to_pylist():
                with file_system.open_input_file(f"{root}/{path}") as file:
                    yield pa.array([file.read()], pa.binary())

    files_df = _list_files(spark, uri, subfolders).filter(
        F.col("path").endswith(suffix)
    )
    cost_bytes = (
        files_df.agg(F.sum(F.col("n_bytes") + _OPEN_COST_BYTES)).first()[0] or 0
    )
    n_partitions = max(
        math.ceil(cost_bytes / _BYTES_PER_TASK), spark.sparkContext.defaultParallelism
    )
    return files_df.repartition(n_partitions, "path").select(
        "path", "modified_at", read_content("path").alias("content")
    )


def scan_workbook_files(
    spark: SparkSession, uri: str, subfolders: bool = True
) -> DataFrame:
    """Read a folder's ``.xlsx`` files, recursively by default, with the ``workbook_files`` schema."""
    return _scan_files(spark, uri, ".xlsx", subfolders)


def scan_text_files(spark: SparkSession, uri: str) -> DataFrame:
    """Recursively read the ``path`` and UTF-8 ``content`` of every file in a folder, regardless of file name."""
    return _scan_files(spark, uri, "").select("path", F.col("content").cast(TEXT))


def scan_staged_files(spark: SparkSession, uri: str) -> DataFrame:
    """Read UTF-8 CSV files, stored in one subfolder per feed, with the ``staged_files`` schema."""
    return _scan_files(spark, uri, ".csv").select(
        "path",
        F.substring_index("path", "/", 1).alias("feed"),
        F.col("modified_at").alias("staged_at"),
        F.col("content").cast(TEXT),
    )


def _scan_responses(spark: SparkSession, uri: str, target_col: str) -> DataFrame:
    pattern = r"(?:\A|/)(\d{8}T\d{6})_(\d+)_([^/@]*)(?:@[^/]*)?\.json\z"
    path_error = F.raise_error(
        F.concat(F.lit("not named like a saved response: "), "path")
    )

    def extract_group(index: int) -> Column:
        return F.when(
            F.col("path").rlike(pattern), F.regexp_extract("path", pattern, index)
        ).otherwise(path_error)

    return _scan_files(spark, uri, ".json").select(
        F.xxhash64("path").alias("response_id"),
        F.url_decode(extract_group(3)).alias(target_col),
        F.to_timestamp_ntz(extract_group(1), F.lit("yyyyMMdd'T'HHmmss")).alias(
            "run_at"
        ),
        extract_group(2).cast(ORDINAL).alias("page_offset"),
        F.col("content").cast(TEXT).alias("body"),
    )


def scan_show_search(spark: SparkSession, uri: str) -> DataFrame:
    """Read saved show search responses, one body per file, with the ``show_responses`` schema."""
    return _scan_responses(spark, uri, "search_term").drop("page_offset")


def scan_episode_list(spark: SparkSession, uri: str) -> DataFrame:
    """Read saved episode listing pages, one body per file, with the ``episode_responses`` schema."""
    return _scan_responses(spark, uri, "show_id")


FOLDER_SCANS = {
    "workbook_files": scan_workbook_files,
    "staged_files": scan_staged_files,
    "show_responses": scan_show_search,
    "episode_responses": scan_episode_list,
}


def read_folder(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the subfolder ``name`` of ``root`` with the schema of the landing table of the same name."""
    return FOLDER_SCANS[name](spark, f"{root}/{name}")
