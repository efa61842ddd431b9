"""Readers for the common CSV dialect: comma-delimited and double-quoted, with doubled quotes, not backslash escapes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.functions.values import parse_fields
from shelfcast.operators.relational import with_columns_once
from shelfcast.operators.sizing import spread

# By default, Spark escapes with a backslash, drops NUL characters, trims whitespace and auto-detects line endings.
CSV_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

# A record ends at the first LF or CRLF outside quotes. Possessive quantifiers keep matching linear and
# avoid stack overflows, regardless of field length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def scan_csv(spark: SparkSession, uri: str, schema: StructType) -> DataFrame:
    """Read exported CSV files with ``schema``, failing on a header mismatch or malformed record."""
    reader = spark.read.schema(schema).options(**CSV_DIALECT)
    return reader.csv(
        uri, header=True, enforceSchema=False, multiLine=True, mode="FAILFAST"
    )


def _split_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. After some characters, ``from_csv`` misreads the next record too."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(record.contains('"'), quoted_fields).otherwise(F.split(record, ","))


def unquote(field_sql: str) -> Column:
    """Unquote and unescape a CSV field, returning null if it is empty."""
    unquoted = rf"""replace(regexp_replace({field_sql}, r'\A"((?:[^"]++|"")*+)"?', '$1'), '""', '"')"""
    cases = f"""WHEN {field_sql} IN ('', '"', '""') THEN NULL WHEN startswith({field_sql}, '"') THEN {unquoted}"""
    return F.expr(f"CASE {cases} ELSE {field_sql} END")


def split_csv_files(
    files_df: DataFrame, repartition_records: bool = False
) -> DataFrame:
    """Explode each file's ``content`` into records with a 1-based ``record_no`` and still-quoted ``fields``.

    The header and blank lines are skipped. Each file is scanned once and parsed by the task that reads it. With
    ``repartition_records``, records are shuffled across tasks first, which reduces skew from a few very large files.
    """
    exploded = F.posexplode(
        F.regexp_extract_all("content", F.lit(_RECORD_PATTERN), 0)
    ).alias("record_no", "text")
    records_df = (
        spread(files_df, "path")
        .select("*", exploded)
        .drop("content")
        .filter("record_no > 0")
    )
    if repartition_records:
        records_df = records_df.repartition("path", "record_no")
    return with_columns_once(records_df, {"fields": _split_fields(F.col("text"))}).drop(
        "text"
    )


def parse_csv_files(
    files_df: DataFrame, schema: StructType, repartition_records: bool = False
) -> DataFrame:
    """Parse the records of each ``(path, content)`` into ``schema`` by position, without failing on bad data.

    Returns parsed rows with ``path``, ``record_no`` and ``width_ok``, which is false for a record with
    too few or too many fields.
    """
    records_df = split_csv_files(
        files_df.select("path", "content"), repartition_records
    )
    raw = F.struct(
        *[
            unquote(f"get(fields, {index})").alias(name)
            for index, name in enumerate(schema.names)
        ]
    )
    typed_df = with_columns_once(
        with_columns_once(records_df, {"raw": raw}), parse_fields(schema)
    )
    width_ok = (F.size("fields") == len(schema)).alias("width_ok")
    return typed_df.select("path", "record_no", width_ok, "raw", *schema.names)
