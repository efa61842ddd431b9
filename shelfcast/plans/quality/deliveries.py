"""Detect duplicate and near-duplicate (corrected) workbook deliveries.

A delivery's *content* is its set of distinct complete sales, so file name, row order and
duplicate rows are ignored. Corrected workbooks cause double counting, because the reports include
both the original and the corrected version of each changed row.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import year_month
from shelfcast.functions.values import is_complete
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.relational import with_group_aggregates
from shelfcast.operators.similarity import (
    ELEMENT_KEY,
    FINGERPRINT_COLUMNS,
    SimilarSets,
    element_key,
    fingerprint,
)
from shelfcast.plans.sales.merged import filter_complete_rows
from shelfcast.schemas import SALE
from shelfcast.sinks.scratch import materialize
from shelfcast.sources.landing import read_table

# Minimum Jaccard similarity between two deliveries' sales to treat them as versions of the same workbook.
SAME_WORKBOOK_THRESHOLD = Fraction(4, 5)


def find_duplicate_deliveries(sheet_rows: DataFrame) -> DataFrame:
    """Find deliveries with the same content as an earlier one (``original_id``). Dropping them loses no sales."""
    # Incomplete rows are excluded from the content, but still count towards the delivery's received_at.
    masked_columns = [
        F.when(is_complete(SALE), F.col(name)).alias(name)
        for name in (*ELEMENT_KEY, "qtd_venda")
    ]
    deliveries = (
        sheet_rows.select("*", *element_key(SALE.names))
        .groupBy("delivery_id", *masked_columns)
        .agg(F.min("received_at").alias("received_at"))
        .groupBy("delivery_id")
        .agg(
            *fingerprint(),
            F.sum("qtd_venda").alias("vendas"),
            F.min("received_at").alias("received_at")
        )
        .filter(F.col("size") > 0)
    )
    earliest = (F.min, F.struct("received_at", "delivery_id"))
    original_id = F.col("original.delivery_id")
    return (
        with_group_aggregates(
            materialize(deliveries),
            [*FINGERPRINT_COLUMNS, "vendas"],
            ["delivery_id"],
            original=earliest,
        )
        .filter(F.col("delivery_id") != original_id)
        .select(
            "delivery_id",
            original_id.alias("original_id"),
            F.col("size").alias("n_sales"),
            "vendas",
        )
    )


def _build_similarity_index(sheet_rows: DataFrame, threshold: Fraction) -> SimilarSets:
    return SimilarSets(
        filter_complete_rows(sheet_rows), "delivery_id", SALE.names, threshold
    )


def find_overlapping_pairs(
    sheet_rows: DataFrame, threshold: Fraction = SAME_WORKBOOK_THRESHOLD
) -> DataFrame:
    """Find all pairs of deliveries whose sales have a Jaccard similarity (``overlap``) of at least ``threshold``."""
    pairs = (
        _build_similarity_index(sheet_rows, threshold)
        .pairs()
        .withColumnsRenamed({"set_a": "delivery_a", "set_b": "delivery_b"})
    )
    return pairs.withColumn(
        "overlap", F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared"))
    )


def cluster_deliveries(
    sheet_rows: DataFrame, threshold: Fraction = SAME_WORKBOOK_THRESHOLD
) -> DataFrame:
    """Return each delivery's family (connected component of overlapping pairs) and that family's latest delivery."""
    members = (
        _build_similarity_index(sheet_rows, threshold)
        .groups()
        .toDF("delivery_id", "family_id")
    )
    arrival_times = sheet_rows.groupBy("delivery_id").agg(
        F.min("received_at").alias("received_at")
    )
    enriched = with_group_aggregates(
        members.join(arrival_times, "delivery_id"),
        ["family_id"],
        ["delivery_id"],
        family_size=(F.sum, F.lit(1)),
        newest=(F.max, F.struct("received_at", "delivery_id")),
    )
    return enriched.select(
        "delivery_id",
        "family_id",
        "family_size",
        F.col("newest.delivery_id").alias("newest_id"),
    )


def compute_corrected_totals(
    sheet_rows: DataFrame, threshold: Fraction = SAME_WORKBOOK_THRESHOLD
) -> DataFrame:
    """Sum monthly units with and without ``superseded_sales``, which are absent from every family's latest delivery."""
    superseded = cluster_deliveries(sheet_rows, threshold).filter(
        F.col("delivery_id") != F.col("newest_id")
    )
    sales = filter_complete_rows(sheet_rows).select("delivery_id", *SALE.names)
    return (
        lookup_join(
            sales,
            materialize(superseded.select("delivery_id", "newest_id")),
            ["delivery_id"],
            "left",
        )
        .groupBy(*SALE.names)
        .agg(F.every(F.col("newest_id").isNotNull()).alias("superseded"))
        .groupBy(*year_month("data_venda"))
        .agg(
            F.sum("qtd_venda").alias("vendas"),
            F.count_if("superseded").alias("superseded_sales"),
            F.sum(F.when(F.col("superseded"), 0).otherwise(F.col("qtd_venda"))).alias(
                "corrected_vendas"
            ),
        )
    )


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the workbooks that were redelivered with identical sales."""
    return find_duplicate_deliveries(read_table(spark, data_dir, "sheet_rows"))


def overlapping_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of workbooks whose sales have a Jaccard similarity of at least 0.8."""
    return find_overlapping_pairs(read_table(spark, data_dir, "sheet_rows"))


def delivery_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster workbooks into families of duplicates and successive corrections."""
    return cluster_deliveries(read_table(spark, data_dir, "sheet_rows"))


def corrected_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported monthly sales with totals from only the latest version of each workbook."""
    return compute_corrected_totals(read_table(spark, data_dir, "sheet_rows"))
