"""Predict page view durations.

Log duration is modelled as the sum of a device baseline, a page effect and a user effect. Each term is the
mean residual after the preceding terms. With few views, page effects shrink towards their section's mean
and user effects towards zero. Unseen pages and users fall back to these priors.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expm1,
    expr,
    greatest,
    least,
    lit,
    log1p,
    zeroifnull,
)

from footfall.functions.urls import url_section
from footfall.jobs import job
from footfall.operators.skew import join_dimension
from footfall.operators.views import filter_signed_in, split_at
from footfall.schemas import EVENTS, PAGES
from footfall.site import MODEL_CUTOFF
from footfall.sources.scratch import materialize, materialize_with_aggregates
from footfall.sources.tables import read_tables

# Smoothing strength: the number of pseudo-observations at the prior value added to each effect.
PRIOR_VIEWS = 2
# Clip log residuals so that outliers such as idle tabs count as at most e**3 (about 20) times the expected duration.
MAX_RESIDUAL = 3.0


def predict_durations(
    history: DataFrame, views: DataFrame, pages: DataFrame
) -> DataFrame:
    """Add ``predicted_ms`` to ``views``, fitting only on the durations in ``history``."""
    training_views = history.filter(col("duration_ms") >= 0)
    log_duration = log1p("duration_ms")
    residual = greatest(
        least(log_duration - col("expected"), lit(MAX_RESIDUAL)), lit(-MAX_RESIDUAL)
    )

    device_stats, mean = materialize_with_aggregates(
        _sum_and_count(training_views, "device_id", log_duration),
        expr("sum(total) / sum(views)"),
    )
    global_mean = lit(mean or 0.0)
    device_effects = device_stats.select(
        "device_id", (_shrink_towards_prior(global_mean) - global_mean).alias("effect")
    )

    training_views = _add_effect(
        training_views.withColumn("expected", global_mean), device_effects, "device_id"
    )
    page_effects = materialize(
        _estimate_page_effects(
            _sum_and_count(training_views, "page_id", residual), pages
        )
    )

    user_stats = _sum_and_count(
        _add_effect(filter_signed_in(training_views), page_effects, "page_id"),
        "user_id",
        residual,
    )
    user_effects = materialize(
        user_stats.select("user_id", _shrink_towards_prior(lit(0.0)).alias("effect"))
    )

    predictions = views.withColumn("expected", global_mean)
    for key, effects in {
        "device_id": device_effects,
        "page_id": page_effects,
        "user_id": user_effects,
    }.items():
        predictions = _add_effect(predictions, effects, key, keys_from=views)
    return predictions.select(
        *views.columns, greatest(expm1("expected"), lit(0.0)).alias("predicted_ms")
    )


def _sum_and_count(df: DataFrame, key: str, value: Column) -> DataFrame:
    return df.groupBy(key).agg(F.sum(value).alias("total"), count("*").alias("views"))


def _shrink_towards_prior(prior: Column) -> Column:
    return coalesce(
        (col("total") + PRIOR_VIEWS * prior) / (col("views") + PRIOR_VIEWS), prior
    )


def _add_effect(
    df: DataFrame, effects: DataFrame, key: str, keys_from: DataFrame | None = None
) -> DataFrame:
    joined = join_dimension(df, effects, key, keys_from=keys_from)
    return joined.withColumn("expected", col("expected") + zeroifnull("effect")).drop(
        "effect"
    )


def _estimate_page_effects(page_stats: DataFrame, pages: DataFrame) -> DataFrame:
    sections = pages.select(
        col("id").alias("page_id"), url_section(col("url_text")).alias("section")
    )
    page_stats = materialize(sections.join(page_stats, "page_id", "full"))
    priors = page_stats.groupBy("section").agg(expr("sum(total) / sum(views) AS prior"))
    return join_dimension(page_stats, priors, "section").select(
        "page_id", _shrink_towards_prior(zeroifnull("prior")).alias("effect")
    )


@job
def predict_view_durations(
    spark: SparkSession, data_dir: str, *, cutoff: str = MODEL_CUTOFF
) -> DataFrame:
    """Predict the duration of each view from ``cutoff`` onwards, for imputation and outlier detection."""
    views, pages = read_tables(spark, data_dir, EVENTS, PAGES)
    return predict_durations(*split_at(views, cutoff), pages).select(
        "id", "duration_ms", "predicted_ms"
    )
