"""Join helpers for documents with arbitrary extra columns and possibly null or duplicate ids."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.joins import lookup_join

# Broadcast up to this many keys (8 or 16 bytes each) to avoid shuffling the whole corpus.
_BROADCAST_KEYS = 2_000_000


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def row_key() -> Column:
    """Build the composite key ``row``, which sorts by id and distinguishes documents that share an id.

    The key is never null. Rows with the same id and text share a key and are treated as one document.
    """
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ).alias("row")


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column, replacing any existing column of the same name."""
    temp_col = temp_column_name()
    nested_df = docs.withColumn(temp_col, struct_col)
    return nested_df.withColumns(
        {
            field: nested_df[temp_col][field]
            for field in nested_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def join_on_row_key(docs: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left join ``results_df``, which must be unique on :func:`row_key`. Unmatched documents get nulls."""
    key_col = temp_column_name()
    struct_col = temp_column_name()
    nested_df = results_df.select(
        F.col("row").alias(key_col),
        F.struct(*results_df.drop("row").columns).alias(struct_col),
    )
    return with_struct_fields(
        docs.withColumn(key_col, row_key()).join(nested_df, key_col, "left"),
        F.col(struct_col),
    ).drop(key_col, struct_col)


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi join ``df`` with ``keys_df``, a materialized key column of the same name. Handles skewed keys."""
    if keys_df.count() <= _BROADCAST_KEYS:
        return df.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
    return lookup_join(df, keys_df, keys_df.columns, "left_semi")


def exclude_by_keys(docs: DataFrame, join_key: Column, keys_df: DataFrame) -> DataFrame:
    """Anti join ``docs`` on ``join_key`` against ``keys_df``, a materialized single-column DataFrame."""
    temp_col = temp_column_name()
    keys_df = keys_df.toDF(temp_col)
    return docs.join(
        F.broadcast(keys_df) if keys_df.count() <= _BROADCAST_KEYS else keys_df,
        join_key == F.col(temp_col),
        "left_anti",
    )


def with_text(results_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Join ``text`` onto ``results_df``, which must be materialized and unique on :func:`row_key`."""
    return (
        filter_by_keys(texts_df, results_df.select("row"))
        .dropDuplicates(["row"])
        .join(results_df, "row")
    )
