"""Validation, deduplication and export of the merged sales.

Workbooks can be delivered more than once and sales have no id, so the deduplication key is all six sale
columns. Text comparison is exact: case, padding and Unicode form matter.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import year_month
from shelfcast.functions.values import is_complete
from shelfcast.operators.day_bitmaps import pack_days, unpack_days
from shelfcast.operators.ordering import with_row_number
from shelfcast.operators.relational import top_k_rows, union_by_name
from shelfcast.schemas import SALE
from shelfcast.sinks.catalog import Database
from shelfcast.sinks.csv_export import CsvExport
from shelfcast.sinks.scratch import checkpoint
from shelfcast.sources.csv_files import parse_csv_files
from shelfcast.sources.landing import read_table
from shelfcast.sources.workbooks import scan_xlsx, select_workbooks

EXPORT_ORDER = ("marca", "linha", "data_venda", "id_marca", "id_linha", "qtd_venda")

# Spark pads part file numbers to five digits; with more files, filename order would not match row order.
_MAX_SORTED_FILES = 100_000


def filter_complete_rows(sheet_rows: DataFrame) -> DataFrame:
    """Keep the rows where all six sale columns are non-null."""
    return sheet_rows.filter(is_complete(SALE))


def deduplicate_sales(sheet_rows: DataFrame) -> DataFrame:
    """Drop incomplete rows and return the distinct sales."""
    bitmaps = pack_days(
        filter_complete_rows(sheet_rows), SALE.names, "data_venda", sold=F.lit(True)
    )
    return unpack_days(bitmaps, "data_venda", F.col("sold")).select(*SALE.names)


def with_year_month(sales: DataFrame) -> DataFrame:
    """Add ``ano`` and ``mes``, the year and month of the sale."""
    return sales.select("*", *year_month("data_venda"))


def aggregate_monthly_sales(sales: DataFrame, *keys: str) -> DataFrame:
    """Compute ``vendas`` (total units) and ``n_sales``, grouped by ``keys``, ``ano`` and ``mes``."""
    grouped = sales.groupBy(*keys, *year_month("data_venda"))
    return grouped.agg(
        F.sum("qtd_venda").alias("vendas"), F.count("*").alias("n_sales")
    )


def export_sorted(sales: DataFrame, export: CsvExport) -> DataFrame:
    """Write the sales as CSV, globally sorted by ``EXPORT_ORDER``, and return them with a ``place`` row number.

    Filename order matches row order. Rows are range partitioned on all six columns, so a large brand spans many files.
    """
    num_files = min(
        int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        _MAX_SORTED_FILES,
    )
    ordered = checkpoint(
        sales.repartitionByRange(num_files, *EXPORT_ORDER).sortWithinPartitions(
            *EXPORT_ORDER
        )
    )
    export.write(ordered)
    return with_row_number(ordered)


def count_by_source(**sources: DataFrame) -> DataFrame:
    """Return each distinct complete sale in the named sources, with its row count per source as ``n_<name>``."""
    tagged = union_by_name(
        filter_complete_rows(df).select(*SALE.names, F.lit(source_id).alias("source"))
        for source_id, df in enumerate(sources.values())
    )
    counts = [
        F.count_if(F.col("source") == source_id).alias(f"n_{name}")
        for source_id, name in enumerate(sources)
    ]
    return tagged.groupBy(*SALE.names).agg(*counts)


def _read_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    staged = read_table(spark, data_dir, "staged_files").filter(
        F.col("feed") == "sales"
    )
    return {
        "workbook": scan_xlsx(
            select_workbooks(read_table(spark, data_dir, "workbook_files"))
        ),
        "csv": parse_csv_files(staged, SALE)
        .filter("width_ok")
        .withColumnRenamed("record_no", "row_no"),
        "stored": read_table(spark, data_dir, "sheet_rows"),
    }


def merged_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated sales from all deliveries."""
    return deduplicate_sales(read_table(spark, data_dir, "sheet_rows"))


def sales_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales after deduplication."""
    return merged_sales(spark, data_dir).agg(F.count("*").alias("n_rows"))


def dated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged sales with their reporting year and month."""
    return with_year_month(merged_sales(spark, data_dir))


def sorted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged sales ordered by brand, product line and date."""
    return merged_sales(spark, data_dir).orderBy(*EXPORT_ORDER)


def sales_first_rows(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Preview the first ``limit`` sales, ordered by all six columns, with the total sale count on each row."""
    sales = merged_sales(spark, data_dir)
    return top_k_rows(sales, SALE.names, limit).withColumn(
        "n_rows", sales.agg(F.count("*")).scalar()
    )


def sales_sorted_export(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Export the merged sales as globally sorted CSV and return them with row numbers in that order."""
    database = database or Database.scratch(spark, "sales")
    return export_sorted(merged_sales(spark, data_dir), database.export("sorted_sales"))


def sales_csv_export(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Export the merged sales as CSV, in no particular order, and read the export back."""
    database = database or Database.scratch(spark, "sales")
    export = database.export("sales")
    export.write(merged_sales(spark, data_dir))
    return export.read(SALE)


def appended_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the complete rows of workbooks, staged CSV files and stored sales, keeping duplicates and lineage."""
    sources = _read_sources(spark, data_dir).items()
    combined = union_by_name(
        filter_complete_rows(df).withColumn("source", F.lit(name))
        for name, df in sources
    )
    return combined.select("source", "path", "delivery_id", "row_no", *SALE.names)


def sales_sources_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct sales across workbooks, staged CSV files and stored rows, with row counts per source."""
    return count_by_source(**_read_sources(spark, data_dir))
