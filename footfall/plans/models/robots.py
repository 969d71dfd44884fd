"""Detect accounts that behave like crawlers.

This is unsupervised outlier detection. The baseline for human behaviour is the median and interquartile
range of three features, with accounts weighted equally regardless of view count. Unlike clustering, it
flags no accounts when there are no crawlers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expm1,
    floor,
    log1p,
    percentile_approx,
    sort_array,
    try_divide,
    when,
    zeroifnull,
)

from footfall.functions.times import to_epoch_seconds
from footfall.jobs import job
from footfall.operators.skew import join_dimension
from footfall.operators.views import filter_signed_in
from footfall.schemas import EVENTS
from footfall.site import SESSION_GAP_SECONDS
from footfall.sources.scratch import materialize
from footfall.sources.tables import read_table

# Pseudo-count of typical views added to each account, so that a few anomalous views have little effect on its score.
PRIOR_VIEWS = 5
ROBOT_SCORE_THRESHOLD = 3.5
# The interquartile range of a normal distribution, in standard deviations.
_IQR_TO_SIGMA_DIVISOR = 1.349
# Lower bound on the standard deviation of the log features: about 25% variation is normal, even among similar accounts.
_MIN_SPREAD = 0.25


def build_account_features(views: DataFrame) -> DataFrame:
    """Compute each account's view count, peak views per half hour, mean seconds between views and typical duration."""
    epoch_seconds = to_epoch_seconds(col("created_at"))
    time_buckets = (
        filter_signed_in(views)
        .groupBy("user_id", floor(epoch_seconds / SESSION_GAP_SECONDS))
        .agg(
            count("*").alias("views"),
            (F.max(epoch_seconds) - F.min(epoch_seconds)).alias("seconds"),
            F.sum(log1p("duration_ms")).alias("log_ms"),
            count("duration_ms").alias("timed"),
        )
    )
    return time_buckets.groupBy("user_id").agg(
        F.sum("views").alias("views"),
        F.max("views").alias("peak_views"),
        try_divide(F.sum("seconds"), F.sum(col("views") - 1)).alias("seconds_per_view"),
        expm1(try_divide(F.sum("log_ms"), F.sum("timed"))).alias("typical_ms"),
    )


def score_accounts(
    views: DataFrame,
    threshold: float = ROBOT_SCORE_THRESHOLD,
    prior_views: int = PRIOR_VIEWS,
) -> DataFrame:
    """Return the output of ``build_account_features`` with ``robot_score`` and ``is_robot`` added.

    The score is the median of the three features' robust z-scores, so a robot must be an outlier in at
    least two. A single outlying feature may just indicate a heavy user or a faulty timer. Every account
    is scored, and its score shrinks towards 0 as if it also had ``prior_views`` typical views.
    """
    accounts = materialize(build_account_features(views))
    features = [log1p("peak_views"), -log1p("seconds_per_view"), -log1p("typical_ms")]
    quartiles = accounts.agg(
        *(percentile_approx(feature, [0.25, 0.5, 0.75]) for feature in features)
    )
    z_scores = []
    for feature, feature_quartiles in zip(features, quartiles.first()):
        q1, median, q3 = feature_quartiles or (0.0, 0.0, 0.0)
        z_scores.append(
            zeroifnull(
                (feature - median) / max((q3 - q1) / _IQR_TO_SIGMA_DIVISOR, _MIN_SPREAD)
            )
        )
    score = (
        sort_array(array(*z_scores))[1] * col("views") / (col("views") + prior_views)
    )
    return accounts.withColumn("robot_score", score).withColumn(
        "is_robot", col("robot_score") > threshold
    )


def flag_robot_views(views: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join each user's ``is_robot`` flag from ``score_accounts`` onto views. Anonymous views count as human."""
    robots = materialize(accounts.filter("is_robot").select("user_id", "is_robot"))
    return join_dimension(views, robots, "user_id").fillna(False, "is_robot")


def summarize_robot_traffic(views: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute total views, robot views, robot share and mean human view duration per page."""
    return (
        flag_robot_views(views, accounts)
        .groupBy("page_id")
        .agg(
            count("*").alias("views"),
            count_if("is_robot").alias("robot_views"),
            (count_if("is_robot") / count("*")).alias("robot_share"),
            avg(when(~col("is_robot"), col("duration_ms"))).alias("human_avg_ms"),
        )
    )


@job
def detect_robot_users(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = ROBOT_SCORE_THRESHOLD,
    prior_views: int = PRIOR_VIEWS
) -> DataFrame:
    """Score every account for crawler-like behaviour, so that reports can exclude crawlers."""
    return score_accounts(read_table(spark, data_dir, EVENTS), threshold, prior_views)


@job
def robot_share_by_page(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = ROBOT_SCORE_THRESHOLD,
    prior_views: int = PRIOR_VIEWS
) -> DataFrame:
    """Report each page's crawler traffic and its mean view duration excluding crawlers."""
    views = read_table(spark, data_dir, EVENTS)
    return summarize_robot_traffic(views, score_accounts(views, threshold, prior_views))
