"""Single-pass profiling of the landing tables before a load."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.functions.json_values import typed_literal
from shelfcast.operators.relational import union_by_name
from shelfcast.plans.sales.merged import filter_complete_rows
from shelfcast.schemas import BOOLEAN, DATE, EPISODE, INTEGER, SALE, SHOW, TEXT
from shelfcast.sources.landing import read_table

REQUIRED_COLUMNS = {"sheet_rows": SALE, "show_rows": SHOW, "episode_rows": EPISODE}

# 2^16 HyperLogLog registers: a standard error of 0.4% in 64 KB per year.
_HLL_PRECISION = 16

# Encode each data type as a (number, text) column pair, so that all fields can be counted in one shuffle.
_NUMBER_AND_TEXT_SQL = {
    INTEGER: "`{}`, string(NULL)",
    BOOLEAN: "bigint(`{}`), string(NULL)",
    DATE: "bigint(unix_date(`{}`)), string(NULL)",
    TEXT: "bigint(NULL), `{}`",
}


def profile_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Compute row, null and exact distinct counts for each field of ``schema``.

    Text fields also get an empty string count and a maximum length.
    """
    stack_args = [
        f"{i}, {_NUMBER_AND_TEXT_SQL[field.dataType].format(field.name)}"
        for i, field in enumerate(schema)
    ]
    unpivoted = df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (field, number, text)"
    )
    # Zero-count placeholders ensure that every field has an output row, even if the table is empty.
    placeholders = df.sparkSession.range(len(schema), numPartitions=1).selectExpr(
        "int(id) AS field", "0L AS count"
    )
    is_text = typed_literal(
        [field.dataType == TEXT for field in schema], "array<boolean>"
    )
    profile = (
        union_by_name([unpivoted.groupBy(*unpivoted.columns).count(), placeholders])
        .groupBy("field")
        .agg(
            F.get(typed_literal(schema.names, "array<string>"), "field").alias(
                "column_name"
            ),
            F.sum("count").alias("n_rows"),
            F.expr("sum(count) FILTER (WHERE number IS NULL AND text IS NULL)").alias(
                "n_null"
            ),
            (F.count("number") + F.count("text")).alias("n_distinct"),
            F.when(
                F.get(is_text, "field"), F.expr("sum(IF(text = '', count, 0))")
            ).alias("n_empty"),
            F.max(F.length("text")).alias("max_length"),
        )
    )
    return profile.drop("field").withColumn("passes", F.col("n_null") == 0)


def estimate_distinct_sales(sheet_rows: DataFrame) -> DataFrame:
    """Count complete rows and estimate distinct sales per arrival year and overall (``period`` "all").

    Tasks shuffle one small HyperLogLog sketch per year instead of their rows.
    """
    yearly_sketches = (
        filter_complete_rows(sheet_rows)
        .groupBy(F.year("received_at").alias("year"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64(*SALE.names), _HLL_PRECISION).alias("sketch"),
        )
    )
    by_year = yearly_sketches.select(
        F.format_string("%04d", "year").alias("period"), "n_rows", "sketch"
    )
    overall = yearly_sketches.agg(
        F.lit("all"), F.coalesce(F.sum("n_rows"), F.lit(0)), F.hll_union_agg("sketch")
    )
    return by_year.union(overall).select(
        "period", "n_rows", F.hll_sketch_estimate("sketch").alias("approx_sales")
    )


def find_frequent_brand_lines(
    sheet_rows: DataFrame, min_share: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Find brand and product line pairs that make up at least ``min_share`` of the rows where both are non-null.

    Partial aggregation before the shuffle is cheaper than a frequency sketch, so
    ``approx_rows`` is in fact exact.
    """
    non_null_rows = sheet_rows.filter(
        F.col("marca").isNotNull() & F.col("linha").isNotNull()
    )
    pair_counts = non_null_rows.groupBy("marca", "linha").agg(
        F.count("*").alias("approx_rows")
    )
    with_total = pair_counts.withColumn(
        "total_rows", pair_counts.agg(F.sum("approx_rows")).scalar()
    )
    return with_total.filter(
        F.col("approx_rows") * min_share.denominator
        >= F.col("total_rows") * min_share.numerator
    )


def required_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the required columns of the stored sales, shows and episodes. A column passes if it has no nulls."""
    return union_by_name(
        profile_columns(read_table(spark, data_dir, table), schema).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, schema in REQUIRED_COLUMNS.items()
    )


def approx_distinct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the row count after deduplication."""
    return estimate_distinct_sales(read_table(spark, data_dir, "sheet_rows"))


def approx_heavy_brand_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report brand and product line pairs that account for at least 0.5% of the incoming rows."""
    return find_frequent_brand_lines(read_table(spark, data_dir, "sheet_rows"))
