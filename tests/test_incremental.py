from datetime import date, datetime
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfcast.plans.sales.incremental import (
    MonthlySalesTable,
    AppendOnlySalesTable,
    sales_incremental_merge,
)
from shelfcast.schemas import SALE
from shelfcast.sinks.catalog import Database
from shelfcast.sinks.snapshots import Snapshots
from tests.support.faults import SimulatedCrash, crash_in
from tests.support.landing import write_landing
from tests.support.rows import assert_same_rows, local_path, collect_rows


def create_sales_df(spark, *months, quantity=1):
    return spark.createDataFrame(
        [(1, "Alfa", 1, "Creme", date(2020, month, 1), quantity) for month in months],
        SALE,
    )


def test_merge_recovers_from_crash_and_appends_new_rows_to_existing_batch(
    spark, database
):
    assert AppendOnlySalesTable(database).merge(create_sales_df(spark, 1, 1, 2), 1) == 2
    with crash_in(Snapshots, "commit"), pytest.raises(SimulatedCrash):
        AppendOnlySalesTable(database).merge(create_sales_df(spark, 2, 3), 2)
    sales_table = AppendOnlySalesTable(database)
    assert [
        sales_table.merge(create_sales_df(spark, 2, 3), batch_no)
        for batch_no in (2, 2, 3)
    ] == [1, 0, 0]
    assert sales_table.merge(create_sales_df(spark, 3, 5), 3) == 1
    assert sales_table.merge(create_sales_df(spark, 4, quantity=None), 4) == 0
    assert_same_rows(
        sales_table.table.scan().select("mes", "batch_no"),
        [(1, 1), (2, 1), (3, 2), (5, 3)],
    )


def test_rerun_merges_only_batches_with_new_rows(spark, database, tmp_path):
    def land_and_merge(run_name, *years):
        """Write one landing row per year, then merge using a database where the table is not yet registered."""
        rows = [
            (1, 1, datetime(year, 6, 1), 1, "Alfa", 1, "Creme", date(2020, 1, 1), year)
            for year in years
        ]
        fresh_database = Database(
            spark, f"{database.name}_{run_name}", database.folder.uri
        )
        with patch.object(
            AppendOnlySalesTable,
            "merge",
            autospec=True,
            side_effect=AppendOnlySalesTable.merge,
        ) as merge_spy:
            merged_df = sales_incremental_merge(
                spark, write_landing(tmp_path, sheet_rows=rows), fresh_database
            )
        return [call.args[2] for call in merge_spy.call_args_list], dict(
            collect_rows(merged_df.select("qtd_venda", "batch_no"))
        )

    assert land_and_merge("first", 2021, 2023) == ([1, 2, 3], {2021: 1, 2023: 3})
    assert land_and_merge("later", 2024) == ([3], {2021: 1, 2023: 3, 2024: 3})


def test_merge_sorts_rows_by_sale_date_within_each_file(spark, database):
    sales_table = AppendOnlySalesTable(database)
    january_date = F.expr("make_date(2020, 1, month(data_venda))")
    sales_table.merge(
        create_sales_df(spark, 7, 3, 12, 1, 9, 5, 2).withColumn(
            "data_venda", january_date
        ),
        1,
    )
    for file in sales_table.table.scan().inputFiles():
        sale_dates = pq.read_table(local_path(file))["data_venda"].to_pylist()
        assert len(sale_dates) > 2 and sale_dates == sorted(sale_dates)


def test_backfill_rewrites_only_partitions_with_new_sales(spark, database):
    sales_table = MonthlySalesTable(database)

    def backfill(df):
        """Run a backfill and return the month partitions that have new files."""
        files_before = set(sales_table.table.scan().inputFiles())
        sales_table.backfill(df)
        return {
            local_path(file).parent.name
            for file in set(sales_table.table.scan().inputFiles()) - files_before
        }

    late_sales_df = create_sales_df(spark, 1, 4).union(
        create_sales_df(spark, 2, quantity=9)
    )
    assert backfill(create_sales_df(spark, 1, 2, 3)) == {"mes=1", "mes=2", "mes=3"}
    assert backfill(late_sales_df) == {"mes=2", "mes=4"}
    assert backfill(late_sales_df) == set()
    assert_same_rows(
        sales_table.table.scan().select("mes", "qtd_venda"),
        [(1, 1), (2, 1), (2, 9), (3, 1), (4, 1)],
    )
