"""Checks for ids and names that do not map one-to-one. Reports group by name, so these split or merge report rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.components import with_component
from shelfcast.operators.relational import with_group_aggregates
from shelfcast.plans.sales.merged import merged_sales
from shelfcast.sinks.scratch import materialize


def _aggregate_id_name_pairs(sales: DataFrame, *dimensions: str) -> DataFrame:
    """Compute the first and last sale date, sale count and total units per ``(dimension, id, name)``."""
    pair_structs = [
        F.struct(
            F.lit(name).alias("dimension"),
            F.col(f"id_{name}").alias("id"),
            F.col(name).alias("name"),
        )
        for name in dimensions
    ]
    unpivoted = sales.select(
        F.inline(F.array(*pair_structs)), "data_venda", "qtd_venda"
    )
    pairs = unpivoted.groupBy("dimension", "id", "name").agg(
        F.min("data_venda").alias("first_sale"),
        F.max("data_venda").alias("last_sale"),
        F.count("*").alias("n_sales"),
        F.sum("qtd_venda").alias("vendas"),
    )
    return materialize(pairs)


def find_conflicting_pairs(sales: DataFrame) -> DataFrame:
    """Find brand and product line id/name pairs where the id has multiple names or the name has multiple ids."""
    pairs = _aggregate_id_name_pairs(sales, "marca", "linha")
    count_agg = (F.sum, F.lit(1))
    pairs = with_group_aggregates(
        pairs, ["dimension", "id"], ["name"], names_for_id=count_agg
    )
    pairs = with_group_aggregates(
        pairs, ["dimension", "name"], ["id"], ids_for_name=count_agg
    )
    count_cols = ("names_for_id", "ids_for_name")
    conflicts = pairs.filter(F.greatest(*count_cols) > 1)
    return conflicts.select(
        "dimension", "id", "name", *count_cols, "first_sale", "last_sale", "vendas"
    )


def resolve_brand_identities(sales: DataFrame) -> DataFrame:
    """Group brand id/name pairs into connected components, linked by shared ids and names.

    Each group is identified by its smallest id and takes its ``current_name`` from its latest sale.
    """
    pairs = _aggregate_id_name_pairs(sales, "marca")
    edges = with_group_aggregates(
        pairs, ["name"], ["id"], first_id=(F.min, "id")
    ).select("id", "first_id")
    groups = with_group_aggregates(
        with_component(pairs, "id", edges, "group_id"),
        ["group_id"],
        ["id", "name"],
        latest=(
            F.min,
            F.struct((-F.unix_date("last_sale")).alias("days_back"), "name"),
        ),
        group_pairs=(F.sum, F.lit(1)),
        group_vendas=(F.sum, "vendas"),
    )
    return groups.select(
        F.col("id").alias("id_marca"),
        F.col("name").alias("marca"),
        "group_id",
        F.col("latest.name").alias("current_name"),
        "group_pairs",
        "group_vendas",
    )


def find_spelling_variants(sales: DataFrame) -> DataFrame:
    """Find brand and product line names that differ from another only in case, accents, Unicode form or padding.

    ``usual_name`` is the spelling with the most sales, and ``all_vendas`` is the total units across all variants.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("n_sales", "vendas")]
    name_totals = (
        _aggregate_id_name_pairs(sales, "marca", "linha")
        .groupBy("dimension", "name")
        .agg(*sum_exprs)
    )
    grouped = with_group_aggregates(
        name_totals.withColumn("plain", F.collate(F.trim("name"), "UNICODE_CI_AI")),
        ["dimension", "plain"],
        ["name"],
        usual=(F.min, F.struct(-F.col("n_sales"), "name")),
        n_spellings=(F.sum, F.lit(1)),
        all_vendas=(F.sum, "vendas"),
    )
    return grouped.filter(F.col("n_spellings") > 1).select(
        "dimension",
        "name",
        F.col("usual.name").alias("usual_name"),
        "n_spellings",
        "vendas",
        "all_vendas",
    )


def id_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report brand and product line ids with multiple names, and names with multiple ids."""
    return find_conflicting_pairs(merged_sales(spark, data_dir))


def brand_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve brands across name and id changes, and report the total units of each resolved brand."""
    return resolve_brand_identities(merged_sales(spark, data_dir))


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spelling variants that split one brand or product line into multiple report rows."""
    return find_spelling_variants(merged_sales(spark, data_dir))
