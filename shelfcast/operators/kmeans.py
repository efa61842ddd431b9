"""Deterministic k-means whose result is independent of partitioning.

MLlib seeds its clusters per partition, so repartitioning the same data changes the result, and it may
return fewer clusters than requested. Here k-means++ sampling is driven by hashes of the points.
A single run can end in a poor local optimum, so several runs share the first passes and only the best continues.
"""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.json_values import typed_literal

Point = list[float]

# Averages are rounded to this many decimals to mask floating-point differences from summation order.
_DECIMALS = 12
_TRIAL_PASSES = 4


@dataclass
class _KMeansRun:
    """State of one run. If ``earlier`` is set, ``centres`` are the means of the clusters those centres defined."""

    centres: list[Point] = field(default_factory=list)
    earlier: list[Point] | None = None


def _replicate_per_run(points: DataFrame, runs: list[_KMeansRun]) -> DataFrame:
    return points.withColumn(
        "_start", F.explode(F.sequence(F.lit(0), F.lit(len(runs) - 1)))
    )


def _distances(features_col: str, centres_by_run: list[list[Point]]) -> Column:
    """Return the squared distance from ``features_col`` to each centre of the row's run (``_start``)."""

    def squared_distance(centre: Column) -> Column:
        squared_diffs = F.zip_with(features_col, centre, lambda a, b: (a - b) * (a - b))
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    return F.transform(
        typed_literal(centres_by_run, "array<array<array<double>>>")[F.col("_start")],
        squared_distance,
    )


def _nearest(distances_col: str) -> Column:
    return (F.array_position(distances_col, F.array_min(distances_col)) - 1).cast("int")


def _seed_centres(
    points: DataFrame, features_col: str, runs: list[_KMeansRun], k: int
) -> None:
    """Fill each run up to ``k`` centres, sampling points weighted by squared distance to the nearest centre."""
    for step in range(min(len(run.centres) for run in runs), k):
        weight = F.coalesce(
            F.array_min(_distances(features_col, [run.centres for run in runs])),
            F.lit(1.0),
        )
        uniform = (
            F.pmod(F.xxhash64(F.lit(step), "_start", features_col), F.lit(2**52)) + 1
        ) / (2**52 + 1)
        sampled_point = F.min(
            F.struct(-F.log(uniform) / F.col("_weight"), features_col)
        )[features_col]
        weighted = (
            _replicate_per_run(points, runs)
            .withColumn("_weight", weight)
            .filter(F.col("_weight") > 0)
        )
        for run_id, centre in weighted.groupBy("_start").agg(sampled_point).collect():
            if len(runs[run_id].centres) < k:
                runs[run_id].centres.append(centre)


def _assign_clusters(
    points: DataFrame, features_col: str, runs: list[_KMeansRun]
) -> DataFrame:
    """Add each row's ``cluster``, its ``distance`` from that cluster's centre, and the ``_nearest`` centre."""
    current_distances = _distances(features_col, [run.centres for run in runs])
    previous_distances = _distances(
        features_col, [run.earlier or run.centres for run in runs]
    )
    return (
        _replicate_per_run(points, runs)
        .withColumns({"_now": current_distances, "_before": previous_distances})
        .withColumns({"_nearest": _nearest("_now"), "cluster": _nearest("_before")})
        .withColumn("distance", F.col("_now")[F.col("cluster")])
    )


def kmeans(
    points: DataFrame,
    features_col: str,
    k: int,
    num_runs: int = 6,
    tolerance: float = 0.005,
    max_passes: int = 300,
) -> tuple[DataFrame, list[Point]]:
    """Cluster rows by the array column ``features_col`` into ``k`` non-empty clusters.

    There are fewer clusters only if there are fewer than ``k`` distinct points.
    Iterates until the fraction of rows closer to another cluster's mean is at most ``tolerance``.
    Returns the rows with ``cluster`` (0-based) and ``distance`` (squared, to the cluster's mean), and
    the means. ``points`` is read once per iteration, so it should be materialized. Raises
    ``RuntimeError`` if the clusters have not converged after ``max_passes`` iterations.
    """
    runs = [_KMeansRun() for _ in range(num_runs)]
    _seed_centres(points, features_col, runs, k)
    if not runs[0].centres:
        return points.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)}), []
    k = len(runs[0].centres)
    dims = range(len(runs[0].centres[0]))
    aggregates = [
        F.array(
            *[F.round(F.avg(F.col(features_col)[dim]), _DECIMALS) for dim in dims]
        ).alias("mean"),
        F.round(F.avg("distance"), _DECIMALS).alias("distance"),
        F.count("*").alias("size"),
        F.count_if(F.col("_nearest") != F.col("cluster")).alias("moved"),
    ]
    for iteration in range(1, max_passes + 1):
        assignments = _assign_clusters(points, features_col, runs)
        stats = sorted(
            assignments.groupBy("_start", "_nearest").agg(*aggregates).collect()
        )
        stats_by_run = [
            [row for row in stats if row["_start"] == run_id]
            for run_id in range(len(runs))
        ]
        best = min(
            range(len(runs)),
            key=lambda run_id: sum(
                row.distance * row.size for row in stats_by_run[run_id]
            ),
        )
        if (
            runs[best].earlier
            and sum(row.moved - tolerance * row.size for row in stats_by_run[best]) <= 0
        ):
            clustered = assignments.filter(F.col("_start") == best).select(
                *points.columns, "cluster", "distance"
            )
            return clustered, runs[best].centres
        for run, clusters in zip(runs, stats_by_run, strict=True):
            run.centres, run.earlier = [row.mean for row in clusters], (
                run.centres if len(clusters) == k else None
            )
        if iteration == _TRIAL_PASSES:
            runs = [runs[best]]
        _seed_centres(points, features_col, runs, k)
    raise RuntimeError(f"the clusters have not settled after {max_passes} passes")
