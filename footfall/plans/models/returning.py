"""Predict which users return next week, using logistic regression on recency and frequency features.

The model is trained on examples from one week earlier, whose labels are known by the cutoff.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    least,
    lit,
    log1p,
    struct,
    when,
)

from footfall.jobs import job
from footfall.operators.views import filter_signed_in
from footfall.schemas import EVENTS
from footfall.site import MODEL_CUTOFF
from footfall.sources.scratch import materialize_with_aggregates
from footfall.sources.tables import read_table

DAYS_PER_WEEK = 7
# Training and prediction use the same lookback length, although prediction has an extra week of history available.
LOOKBACK_WEEKS = 3


def predict_returns(
    views: DataFrame, cutoff: str, lookback_weeks: int = LOOKBACK_WEEKS
) -> DataFrame:
    """Predict the ``probability`` of a view in the week from the ``cutoff`` date, for each user seen before it.

    ``returned`` is the actual outcome. Features cover the last ``lookback_weeks``, and recency is capped at that length.
    """
    day_offset = datediff(
        col("created_at").cast("date"), lit(cutoff).cast("date")
    ).alias("day")
    daily_views = (
        filter_signed_in(views)
        .groupBy("user_id", day_offset)
        .agg(count("*").alias("views"))
    )
    users = daily_views.groupBy("user_id").agg(
        _weekly_example(-DAYS_PER_WEEK, lookback_weeks).alias("last_week"),
        _weekly_example(0, lookback_weeks).alias("this_week"),
    )
    users, return_rate = materialize_with_aggregates(
        users.filter("this_week IS NOT NULL"), avg("last_week.label")
    )
    if return_rate in (None, 0.0, 1.0):
        # Training requires examples of both classes, so fall back to a constant probability.
        probability = lit(0.5 if return_rate is None else return_rate)
    else:
        training_examples = users.filter("last_week IS NOT NULL").select("last_week.*")
        probability = _fit_return_probability(
            training_examples, col("this_week.features")
        )
    return users.select(
        "user_id",
        probability.alias("probability"),
        (col("this_week.label") == 1).alias("returned"),
    )


def _fit_return_probability(training_examples: DataFrame, features: Column) -> Column:
    """Fit the regression and return it as a column expression over ``features``, so executors do not need the model."""
    vectorized_examples = training_examples.withColumn(
        "features", array_to_vector("features")
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(vectorized_examples)
    terms = (
        weight * features[index]
        for index, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _weekly_example(start_day: int, lookback_weeks: int) -> Column:
    """Aggregate a user's daily views into ``features`` as of ``start_day`` and a ``label`` for the week it starts.

    The result is null for users with no views before ``start_day``.
    """
    days_ago = start_day - col("day")
    recency = F.min(when(days_ago > 0, days_ago))
    lookback_days = lookback_weeks * DAYS_PER_WEEK
    raw_features = [
        least(recency, lit(lookback_days)),
        F.sum(when(days_ago.between(1, lookback_days), col("views")).otherwise(0)),
        *(
            count_if(days_ago.between(1, weeks * DAYS_PER_WEEK))
            for weeks in range(1, lookback_weeks + 1)
        ),
    ]
    label = (
        bool_or(days_ago.between(1 - DAYS_PER_WEEK, 0)).cast("double").alias("label")
    )
    return when(
        recency.isNotNull(),
        struct(array(*map(log1p, raw_features)).alias("features"), label),
    )


@job
def predict_returning_users(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: str = MODEL_CUTOFF,
    lookback_weeks: int = LOOKBACK_WEEKS
) -> DataFrame:
    """Predict each known user's probability of returning in the week from ``cutoff``, alongside the actual outcome.

    Features are computed from the preceding ``lookback_weeks`` of activity.
    """
    return predict_returns(read_table(spark, data_dir, EVENTS), cutoff, lookback_weeks)
