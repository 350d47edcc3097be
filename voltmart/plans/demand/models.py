"""Models fitted to the forecasts: per-bus linear trends and clustering of buses by daily load shape."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, regr_slope

from voltmart.operators.joins import lookup_join
from voltmart.parallel import parallel_map
from voltmart.plans.demand.forecasts import (
    HOURS,
    MEASURE_COLUMN,
    filter_valid_hours,
    filter_valid_measures,
)
from voltmart.scratch import materialize

MIN_TREND_POINTS = 3


def extrapolate_trend(forecasts: DataFrame, horizon_years: int = 5) -> DataFrame:
    """Fit a least-squares line to each bus's yearly mean loads and extrapolate ``horizon_years`` past its last year."""
    group_keys = ["escenario", "vintage", "nombre_barra"]
    yearly_means = (
        filter_valid_measures(forecasts, "nombre_barra", "ano")
        .groupBy(*group_keys, "ano")
        .agg(avg(MEASURE_COLUMN).alias("mw"))
    )
    trends = yearly_means.groupBy(*group_keys).agg(
        count("*").cast("int").alias("points"),
        regr_slope("mw", "ano").alias("slope"),
        avg("mw").alias("mean_mw"),
        avg("ano").alias("mean_year"),
        F.max("ano").alias("last_year"),
    )
    future_years = trends.filter(col("points") >= MIN_TREND_POINTS).withColumn(
        "ano", expr(f"explode(sequence(last_year + 1, last_year + {horizon_years}))")
    )
    return future_years.selectExpr(
        *group_keys,
        "ano",
        "points",
        "slope",
        "mean_mw + slope * (ano - mean_year) as predicted_mw",
    )


def compute_load_shapes(forecasts: DataFrame) -> DataFrame:
    """Compute each bus's ``shape``: its 24 hourly mean loads, normalized by their mean.

    Buses with a missing hour or a non-positive mean are dropped.
    """
    mean_exprs = (
        expr(f"avg(if(hora = {hour}, {MEASURE_COLUMN}, null)) as hour_{hour}")
        for hour in HOURS
    )
    hourly_means = (
        filter_valid_hours(forecasts, "nombre_barra")
        .groupBy("nombre_barra")
        .agg(*mean_exprs)
    )
    hour_columns = hourly_means.columns[1:]
    valid_profiles = hourly_means.withColumn(
        "level", expr(f"({' + '.join(hour_columns)}) / {len(hour_columns)}")
    ).filter("level > 0")
    return valid_profiles.selectExpr(
        "nombre_barra",
        f"array({', '.join(f'{hour} / level' for hour in hour_columns)}) as shape",
    )


def cluster_shapes(
    shapes: DataFrame, centroids_path: str, num_clusters: int = 5, num_runs: int = 3
) -> DataFrame:
    """Cluster :func:`compute_load_shapes` output with k-means and write the centroids to ``centroids_path``.

    k-means can converge to a poor local optimum, so it is run with ``num_runs`` seeds and the lowest-cost model is used.
    ``centroids_path`` must not exist yet. Returns each bus's ``cluster``, centroid ``distance`` and ``peak_ratio``.
    """
    spark = shapes.sparkSession
    shapes = materialize(shapes, "load-shapes")
    # Spark's k-means fails if initialization finds fewer than k centroids; each init step adds at least one.
    num_clusters = shapes.select("shape").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        assignments = shapes.withColumn("cluster", lit(0))
    else:
        features = shapes.withColumn("features", array_to_vector("shape"))
        kmeans_params = {
            "k": num_clusters,
            "initSteps": num_clusters,
            "maxIter": 100,
            "tol": 1e-5,
            "predictionCol": "cluster",
        }
        estimators = [KMeans(seed=seed, **kmeans_params) for seed in range(num_runs)]
        models = parallel_map(
            spark, lambda estimator: estimator.fit(features), estimators
        )
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(features)

    centroid_expr = expr(
        f"array({', '.join(f'avg(shape[{hour - 1}])' for hour in HOURS)}) as centre"
    )
    centroids = assignments.groupBy("cluster").agg(
        count("*").alias("buses"), centroid_expr
    )
    centroids.write.parquet(centroids_path)
    return lookup_join(
        assignments,
        spark.read.schema(centroids.schema).parquet(centroids_path),
        "cluster",
    ).selectExpr(
        "nombre_barra",
        "cluster",
        "sqrt(aggregate(zip_with(shape, centre, (a, b) -> a - b), 0D, (sum, gap) -> sum + gap * gap)) as distance",
        "array_max(shape) as peak_ratio",
    )
