"""Bot detection for audited accounts, using a random forest trained on the labeled subset.

An account may be automated in only some sessions, so features include per-session extremes as well as averages.
"""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    lit,
    log1p,
    stddev_pop,
    when,
)

from footfall.functions.draws import sample_bernoulli
from footfall.jobs import job
from footfall.operators.sessions import SESSION_KEY, find_hot_users, sessionize
from footfall.operators.skew import join_dimension
from footfall.operators.views import count_visitors
from footfall.schemas import ACCOUNT_REVIEWS, AUDIT_VIEWS
from footfall.sources.scratch import materialize, materialize_with_aggregates
from footfall.sources.tables import read_tables

HOLDOUT_FRACTION = 0.2
# Minimum views needed to measure a session's regularity. Shorter sessions count toward averages but not min/max.
_REGULARITY_MIN_VIEWS = 4
_MISSING_VALUE = -1.0


def build_account_features(views: DataFrame) -> DataFrame:
    """Return each account's ``views`` count and ``features`` describing session pace, regularity and page choice."""
    page_user_counts = materialize(
        count_visitors(views, "page_id").select("page_id", "known_users")
    )
    seconds_to_next = when(~col("closes"), col("next_second") - col("second"))
    session_metrics = {
        "pace": avg(log1p(seconds_to_next)),
        "unevenness": stddev_pop(when(seconds_to_next > 0, log1p(seconds_to_next))),
        "duration": avg(log1p("duration_ms")),
        "duration_spread": stddev_pop(log1p("duration_ms")),
        "reloads": avg((col("next_page_id") == col("page_id")).cast("int")),
        "rising_pages": avg((col("next_page_id") > col("page_id")).cast("int")),
        "popularity": avg(log1p("known_users")),
    }
    sessionized = sessionize(
        join_dimension(views, page_user_counts, "page_id"),
        "duration_ms",
        "known_users",
        hot=find_hot_users(views),
    )
    sessions = sessionized.apply(
        lambda df: df.groupBy(*SESSION_KEY).agg(
            count("*").alias("views"),
            *(metric.alias(name) for name, metric in session_metrics.items())
        )
    )
    features = [F.sum("views"), F.max("views"), count("*")]
    for metric in map(col, session_metrics):
        long_session_metric = when(col("views") >= _REGULARITY_MIN_VIEWS, metric)
        features += [
            avg(metric),
            F.min(long_session_metric),
            F.max(long_session_metric),
        ]
    imputed_features = (coalesce(feature, lit(_MISSING_VALUE)) for feature in features)
    return sessions.groupBy("user_id").agg(
        F.sum("views").alias("views"), array(*imputed_features).alias("features")
    )


def classify_accounts(
    views: DataFrame, reviews: DataFrame, held_out_share: float = HOLDOUT_FRACTION
) -> DataFrame:
    """Predict each account's ``crawler_probability``, training on accounts labeled ``person`` or ``crawler``.

    A fraction of accounts is flagged ``held_out`` and excluded from training, so the model can be evaluated on them.
    """
    verdict = col("verdict")
    label = when(
        ~col("held_out") & verdict.isin("person", "crawler"),
        (verdict == "crawler").cast("double"),
    )
    accounts = build_account_features(views).join(
        reviews.select("user_id", "verdict"), "user_id", "left"
    )
    accounts = accounts.withColumn(
        "held_out",
        sample_bernoulli(col("user_id"), "held-out accounts", held_out_share),
    )
    accounts, crawler_share = materialize_with_aggregates(
        accounts.withColumn("label", label), avg("label")
    )
    if crawler_share in (None, 0.0, 1.0):
        # Training requires examples of both classes, so fall back to a constant probability.
        probability = lit(crawler_share or 0.0)
    else:
        accounts = accounts.withColumn("features", array_to_vector("features"))
        classifier = RandomForestClassifier(
            numTrees=60, maxDepth=8, minInstancesPerNode=3, seed=0
        )
        accounts = classifier.fit(accounts.filter("label IS NOT NULL")).transform(
            accounts
        )
        probability = vector_to_array("probability")[1]
    prediction_cols = [
        probability.alias("crawler_probability"),
        (probability >= 0.5).alias("is_robot"),
    ]
    return accounts.select("user_id", "views", "verdict", "held_out", *prediction_cols)


@job
def audit_accounts(
    spark: SparkSession, data_dir: str, *, held_out_share: float = HOLDOUT_FRACTION
) -> DataFrame:
    """Predict the probability that each audited account is automated, training on the labeled accounts."""
    return classify_accounts(
        *read_tables(spark, data_dir, AUDIT_VIEWS, ACCOUNT_REVIEWS), held_out_share
    )
