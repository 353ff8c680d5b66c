"""Compare locations by the shape of their weekly case curves, independent of scale."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from epitally.functions.constants import typed_literal
from epitally.operators.nearest import nearest_by_cosine
from epitally.operators.reshape import computed_once
from epitally.session import materialize, work_folder
from epitally.sources.feeds import read_series
from epitally.sources.stored import publish
from epitally.sources.tables import create_small_df


def build_normalized_curves(series: DataFrame) -> DataFrame:
    """Return ``line_id`` and ``curve``, the L2-normalized weekly cases ending on the last date.

    Negative counts are clipped to 0. Series with a missing weekly total or no cases are dropped.
    """
    weekly_cases = """
        transform(filter(sequence((size(totals) - 1) % 7, size(totals) - 1, 7), i -> i >= 7),
                  i -> IF(totals[i] < totals[i - 7], 0, totals[i] - totals[i - 7]))
    """
    l2_norm = "sqrt(aggregate(weeks, 0D, (squares, x) -> squares + x * x))"
    return (
        series.transform(computed_once, "weeks", weekly_cases)
        .transform(computed_once, "length", l2_norm)
        .filter("length > 0")
        .selectExpr("line_id", "transform(weeks, x -> x / length) AS curve")
    )


def similar_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each location, find the five locations worldwide with the most similar curves."""
    return find_nearest_neighbors(read_series(spark, data_dir, "confirmed"))


def find_nearest_neighbors(
    series: DataFrame, k: int = 5, exact: bool = False
) -> DataFrame:
    """Return the ``k`` nearest neighbors of each series by cosine similarity.

    Unless ``exact`` is set, the search is approximate: a few percent of results are next-best matches.
    """
    matches = nearest_by_cosine(
        build_normalized_curves(series).toDF("id", "vector"), k, exact
    )
    return matches.toDF("line_id", "match_rank", "similar_line_id", "similarity")


def curve_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into eight clusters by epidemic curve shape."""
    series = read_series(spark, data_dir, "confirmed")
    return cluster_shapes(series, work_folder(spark, "shape-centres"))


def cluster_shapes(
    series: DataFrame, output_dir: str, num_clusters: int = 8
) -> DataFrame:
    """Fit k-means centroids, write them to ``output_dir``, and assign each curve to the nearest."""
    curves = materialize(build_normalized_curves(series))
    centroids = _fit_centroids(curves, num_clusters)
    schema = "cluster_no int, centre array<double>"
    publish(
        create_small_df(
            series.sparkSession, list(enumerate(centroids)), schema
        ).coalesce(1),
        output_dir,
    )
    distances = """
        transform(centres, (centre, i) -> named_struct(
            'centre_distance', sqrt(aggregate(
                zip_with(curve, centre, (x, y) -> (x - y) * (x - y)), 0D, (sum, x) -> sum + x)),
            'cluster_no', i))
    """
    assignments = materialize(
        curves.withColumn(
            "centres", typed_literal(centroids, "array<array<double>>")
        ).selectExpr("line_id", f"inline(array(array_min({distances})))")
    )
    cluster_sizes = assignments.groupBy("cluster_no").agg(
        expr("count(*) AS cluster_size")
    )
    return assignments.join(broadcast(cluster_sizes), "cluster_no").select(
        "line_id", "cluster_no", "centre_distance", "cluster_size"
    )


def _fit_centroids(curves: DataFrame, num_clusters: int) -> list[list[float]]:
    """Return ``num_clusters`` k-means centroids, or fewer if there are too few distinct curves."""
    first_row = curves.select("curve").first()
    if first_row is None:
        return []
    # MLlib cannot fit when all curves are identical. This check stops at the first different curve.
    if curves.filter(
        col("curve") != typed_literal(first_row.curve, "array<double>")
    ).isEmpty():
        return [first_row.curve]
    kmeans = KMeans(k=num_clusters, maxIter=12, tol=1e-3, seed=0)
    model = kmeans.fit(curves.select(array_to_vector("curve").alias("features")))
    return [centroid.tolist() for centroid in model.clusterCenters()]
