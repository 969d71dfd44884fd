"""Behavioural user segmentation with k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    ln,
    log1p,
    stddev_pop,
    when,
)

from footfall.jobs import job
from footfall.operators.views import filter_signed_in
from footfall.schemas import EVENTS
from footfall.sources.scratch import materialize_with_aggregates
from footfall.sources.tables import read_table


def build_user_features(views: DataFrame) -> DataFrame:
    """Compute views, active days, distinct pages and mean duration (0 if never measured) per signed-in user."""
    valid_duration = when(col("duration_ms") >= 0, col("duration_ms"))
    return (
        filter_signed_in(views)
        .groupBy("user_id")
        .agg(
            count("*").alias("views"),
            count_distinct(col("created_at").cast("date")).alias("active_days"),
            count_distinct("page_id").alias("pages"),
            coalesce(avg(valid_duration), lit(0.0)).alias("avg_ms"),
        )
    )


def assign_segments(views: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Return the output of ``build_user_features`` with a zero-based ``segment`` added.

    Clustering gives equal weight to view count, active days, page diversity and mean duration.
    """
    features = [
        ln("views"),
        ln("active_days"),
        col("pages") / col("views"),
        log1p("avg_ms"),
    ]
    users, *stddevs = materialize_with_aggregates(
        build_user_features(views), *map(stddev_pop, features)
    )
    # Euclidean distance is translation-invariant, so features are scaled but need not be centred.
    scaled_features = [
        feature / stddev for feature, stddev in zip(features, stddevs) if stddev
    ]
    if not scaled_features:
        return users.withColumn("segment", lit(0))
    user_vectors = users.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.01, predictionCol="segment").fit(
        user_vectors
    )
    return model.transform(user_vectors).drop("features")


@job
def segment_users(
    spark: SparkSession, data_dir: str, *, k: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster users into segments with similar behaviour."""
    return assign_segments(read_table(spark, data_dir, EVENTS), k, seed)
