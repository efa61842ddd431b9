"""The sales table and its four reports of units sold.

Reports group by name, so ids that share a name are aggregated together. Returns (negative units) are included.
"""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import is_before
from shelfcast.operators.relational import union_by_name
from shelfcast.plans.sales.merged import (
    deduplicate_sales,
    merged_sales,
    aggregate_monthly_sales,
)
from shelfcast.schemas import SALE
from shelfcast.session import run_concurrently
from shelfcast.sinks.catalog import Database, Table
from shelfcast.sinks.scratch import materialize
from shelfcast.sources.landing import read_table

SALES_TABLE = "sales"

_DIMENSIONS = ("marca", "linha", "ano", "mes")
_DERIVED_COLUMN_SQL = {
    "ano": "CAST(year(data_venda) AS BIGINT)",
    "mes": "CAST(month(data_venda) AS BIGINT)",
}
_TOTAL = "total"


class TotalsMismatchError(RuntimeError):
    """Raised when a report's totals do not match the grand total."""


@dataclass(frozen=True)
class Report:
    """A report of units sold, grouped by ``columns``."""

    name: str
    columns: tuple[str, ...]

    @property
    def view(self) -> str:
        """The name of the report's published view."""
        return f"sales_by_{self.name}"

    @property
    def order(self) -> list[str]:
        """The sort keys. Rows sort by year before month, although the month column is displayed first."""
        return [name for name in _DIMENSIONS if name in self.columns]

    def query(self, table: str) -> str:
        """Build the report's SQL query against the given sales table."""
        columns = ", ".join(
            f"{_DERIVED_COLUMN_SQL.get(name, name)} AS {name}" for name in self.columns
        )
        return f"SELECT {columns}, sum(qtd_venda) AS vendas FROM {table} GROUP BY ALL ORDER BY {', '.join(self.order)}"


BY_MONTH = Report("month", ("mes", "ano"))
BY_BRAND_LINE = Report("brand_line", ("marca", "linha"))
BY_BRAND_MONTH = Report("brand_month", ("marca", "mes", "ano"))
BY_LINE_MONTH = Report("line_month", ("linha", "mes", "ano"))
REPORTS = (BY_MONTH, BY_BRAND_LINE, BY_BRAND_MONTH, BY_LINE_MONTH)


def ensure_sales_table(
    database: Database, reports: tuple[Report, ...] = REPORTS
) -> Table:
    """Create the sales table and the views for ``reports`` if they do not exist."""
    table = database.ensure_table(SALES_TABLE, SALE)
    for report in reports:
        database.ensure_view(report.view, report.query(table.name))
    return table


def publish_report(sales: DataFrame, database: Database, report: Report) -> DataFrame:
    """Overwrite the sales table with ``sales`` and read ``report`` through its view."""
    ensure_sales_table(database, (report,)).overwrite(sales)
    return database.scan(report.view)


def build_rollup(sales: DataFrame) -> DataFrame:
    """Compute the four reports and the grand total in one pass. Columns outside a report's grouping set are null."""
    grouping_key = F.concat_ws(
        ",", *[F.when(F.grouping(name) == 0, name) for name in _DIMENSIONS]
    )
    report_name = F.coalesce(
        *[
            F.when(grouping_key == ",".join(report.order), report.name)
            for report in REPORTS
        ],
        F.lit(_TOTAL),
    )
    return (
        aggregate_monthly_sales(sales, "marca", "linha")
        .groupingSets([*(report.order for report in REPORTS), []], *_DIMENSIONS)
        .agg(
            report_name.alias("report"),
            F.sum("vendas").alias("vendas"),
            F.sum("n_sales").alias("n_sales"),
        )
        .filter(F.col("n_sales") > 0)
        .select("report", *_DIMENSIONS, "vendas", "n_sales")
    )


def write_reports(rollup: DataFrame, database: Database) -> None:
    """Write each report from :func:`build_rollup` to the table ``report_<name>``.

    Raises :class:`TotalsMismatchError` before writing if any report's totals differ from the grand total.
    """
    total_rows = (
        rollup.groupBy("report").agg(F.sum("vendas"), F.sum("n_sales")).collect()
    )
    totals = {name: (units, count) for name, units, count in total_rows}
    if any(totals.get(report.name) != totals.get(_TOTAL) for report in REPORTS):
        raise TotalsMismatchError(f"units and sales per report: {totals}")

    def write_report(report: Report) -> None:
        rows = rollup.filter(F.col("report") == report.name).select(
            *report.columns, "vendas", "n_sales"
        )
        database.publish(f"report_{report.name}", rows)

    run_concurrently(
        database.spark, [partial(write_report, report) for report in REPORTS]
    )


def sales_by_month(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Publish units sold per year and month."""
    database = database or Database.scratch(spark, "sales")
    return publish_report(merged_sales(spark, data_dir), database, BY_MONTH)


def sales_by_brand_line(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Publish units sold per brand and product line."""
    database = database or Database.scratch(spark, "sales")
    return publish_report(merged_sales(spark, data_dir), database, BY_BRAND_LINE)


def sales_by_brand_month(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Publish units sold per brand, year and month."""
    database = database or Database.scratch(spark, "sales")
    return publish_report(merged_sales(spark, data_dir), database, BY_BRAND_MONTH)


def sales_by_line_month(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Publish units sold per product line, year and month."""
    database = database or Database.scratch(spark, "sales")
    return publish_report(merged_sales(spark, data_dir), database, BY_LINE_MONTH)


def published_sales(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Publish the merged sales as a table and read it back from the catalog."""
    database = database or Database.scratch(spark, "sales")
    return database.publish(SALES_TABLE, merged_sales(spark, data_dir))


def sales_rollup_tables(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Write the four report tables from a single scan of the sales, reconciled against the grand total."""
    database = database or Database.scratch(spark, "sales")
    rollup = materialize(build_rollup(merged_sales(spark, data_dir)))
    write_reports(rollup, database)
    return rollup


def sales_view_after_reload(
    spark: SparkSession, data_dir: str, cutoff: date = date(2022, 1, 1)
) -> DataFrame:
    """Snapshot the monthly view after loading rows received before ``cutoff``, and after overwriting with the rest."""
    database = Database.scratch(spark, "sales")
    rows = read_table(spark, data_dir, "sheet_rows")
    before_cutoff = is_before("received_at", cutoff)
    snapshots = []
    for load_no, load_filter in enumerate((before_cutoff, ~before_cutoff), start=1):
        view = publish_report(
            deduplicate_sales(rows.filter(load_filter)), database, BY_MONTH
        )
        snapshots.append(materialize(view.select(F.lit(load_no).alias("load_no"), "*")))
    return union_by_name(snapshots)
