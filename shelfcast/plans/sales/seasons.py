"""Cluster brands by sales seasonality for inventory and campaign planning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.json_values import typed_literal
from shelfcast.operators.kmeans import kmeans
from shelfcast.plans.sales.merged import merged_sales
from shelfcast.sinks.catalog import Database
from shelfcast.sinks.scratch import materialize


def season_profiles(sales: DataFrame) -> DataFrame:
    """Return ``n_sales`` and monthly shares (``profile``) per brand with sales in all twelve months, pooling years."""
    monthly_counts = sales.groupBy("marca", F.month("data_venda").alias("mes")).count()
    brand_counts = monthly_counts.groupBy("marca").agg(
        F.sum("count").alias("n_sales"),
        F.sort_array(F.collect_list(F.struct("mes", "count"))).alias("months"),
    )
    profile = F.transform("months", lambda month: month["count"] / F.col("n_sales"))
    return brand_counts.filter(F.size("months") == 12).select(
        "marca", "n_sales", profile.alias("profile")
    )


def cluster_brands(
    sales: DataFrame, database: Database, n_clusters: int = 4
) -> DataFrame:
    """Return each brand's ``cluster_no`` and squared ``distance`` from the cluster centroid.

    Clusters are numbered from 1, ordered by their alphabetically first brand. The centroids are
    published to the ``season_profiles`` table.
    """
    assignments, centroids = kmeans(
        materialize(season_profiles(sales)), "profile", n_clusters
    )
    first_brands = (
        assignments.groupBy("cluster").agg(F.min("marca").alias("marca")).collect()
    )
    order = typed_literal(
        [row.cluster for row in sorted(first_brands, key=lambda row: row.marca)],
        "array<int>",
    )
    cluster_no = (
        F.array_position(order, F.col("cluster")).cast("int").alias("cluster_no")
    )
    mean_profile = F.get(
        typed_literal(centroids, "array<array<double>>"), "cluster"
    ).alias("mean_profile")
    cluster_sizes = assignments.groupBy("cluster").agg(F.count("*").alias("n_brands"))
    database.publish(
        "season_profiles", cluster_sizes.select(cluster_no, "n_brands", mean_profile)
    )
    return assignments.select("marca", "n_sales", cluster_no, "distance")


def brand_season_clusters(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Cluster brands with year-round sales into four seasonal patterns."""
    database = database or Database.scratch(spark, "sales")
    return cluster_brands(merged_sales(spark, data_dir), database)
