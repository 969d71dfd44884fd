"""Incrementally maintain a summary table by date, country and page.

Distinct user counts are not additive across increments, so each increment is stored pre-aggregated per
user, and the affected date partitions are recomputed from those rows. Other partitions are not read or written.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count

from footfall.jobs import job
from footfall.operators.ranking import split_into_ranges, within_id_range
from footfall.operators.views import with_country_and_date, total_duration
from footfall.schemas import EVENTS, Table
from footfall.sources.scratch import materialize
from footfall.sources.store import Store
from footfall.sources.tables import read_table

_KEY_COLUMNS = {"view_date": "date", "country": "string", "page_id": "bigint"}
DAILY_VISITS = Table(
    "daily_page_visits",
    {
        **_KEY_COLUMNS,
        "user_id": "bigint",
        "views": "bigint",
        "total_duration_ms": "bigint",
    },
    partition_by=("view_date",),
)
DAILY_SUMMARY = Table(
    "daily_page_summary",
    {
        **_KEY_COLUMNS,
        "views": "bigint",
        "unique_users": "bigint",
        "total_duration_ms": "bigint",
    },
    partition_by=("view_date",),
)
APPLIED_VIEWS = Table("daily_page_summary_ids", {"id": "bigint"})


def update_daily_summary(store: Store, views: DataFrame) -> None:
    """Merge ``views`` into the summary, skipping ids that were already applied. Increments may arrive in any order."""
    with store.update() as update:
        views = with_country_and_date(views)
        applied_ids = (
            update.read(APPLIED_VIEWS).filter(within_id_range(views)).select("id")
        )
        if not applied_ids.isEmpty():
            new_ids = materialize(
                views.select("id").join(applied_ids, "id", "left_anti")
            )
            views = materialize(views.join(new_ids, "id", "left_semi"))
        affected_dates = views.agg(collect_set("view_date")).first()[0]
        if not affected_dates:
            return
        update.append(APPLIED_VIEWS, views)
        update.append(
            DAILY_VISITS,
            views.groupBy(*_KEY_COLUMNS, "user_id").agg(
                count("*").alias("views"), total_duration()
            ),
        )
        visits = update.read(DAILY_VISITS, affected_dates)
        sum_exprs = [F.sum(name).alias(name) for name in ("views", "total_duration_ms")]
        user_totals = visits.groupBy(*_KEY_COLUMNS, "user_id").agg(*sum_exprs)
        update.replace(
            DAILY_SUMMARY,
            user_totals.groupBy(*_KEY_COLUMNS).agg(
                *sum_exprs, count("*").alias("unique_users")
            ),
            affected_dates,
        )


@job
def merge_daily_page_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    increments: int = 3
) -> DataFrame:
    """Incrementally update the daily summary of views and users, including late-arriving views for earlier dates."""
    store = Store(spark, out_dir)
    views = read_table(spark, data_dir, EVENTS)
    for increment_filter in split_into_ranges(views, "id", increments):
        update_daily_summary(store, views.filter(increment_filter))
    return store.read(DAILY_SUMMARY)
