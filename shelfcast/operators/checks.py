"""Row-level validation that either fails the Spark job on the first invalid row or records each rejection reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.functions.values import first_error_message, parse_fields
from shelfcast.operators.relational import with_columns_once
from shelfcast.schemas import TEXT


def fail_on(df: DataFrame, error: Column) -> DataFrame:
    """Return ``df`` unchanged, but raise the ``error`` message on evaluating a row where it is not null.

    The check is embedded in a generator that emits each row. Spark would prune a check in an unused
    column, and could let downstream filters drop an invalid row before a check in a filter ran.
    """
    return df.select(
        F.inline(
            F.when(error.isNotNull(), F.raise_error(error)).otherwise(
                F.array(F.struct("*"))
            )
        )
    )


def reject_invalid_rows(df: DataFrame, error: Column, strict: bool) -> DataFrame:
    """Apply :func:`fail_on` if ``strict``. Otherwise record each row's first error in the ``refusal`` column."""
    if strict:
        return fail_on(df, error)
    return df.withColumn(
        "refusal", F.coalesce("refusal", error) if "refusal" in df.columns else error
    )


def enforce_schema(df: DataFrame, schema: StructType, strict: bool = True) -> DataFrame:
    """Parse string columns into the types declared in ``schema``.

    Missing or invalid values are reported by field name through :func:`reject_invalid_rows`.
    Spark enforces neither ``NOT NULL`` on files nor strict conversions by itself.
    """
    raw_df = df.select(
        F.struct(*[F.col(name).cast(TEXT).alias(name) for name in schema.names]).alias(
            "raw"
        )
    )
    return reject_invalid_rows(
        with_columns_once(raw_df, parse_fields(schema)),
        first_error_message(schema),
        strict,
    ).drop("raw")
