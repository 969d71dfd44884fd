"""Migrate the flat table to the star schema.

The flat table allows values that violate the star schema's constraints. Such views are quarantined with their
rejection reasons and never truncated, since that would turn the country ``UKR`` into ``UK``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, upper, when

from footfall.functions.times import TimeLike, parse_time, time_literal
from footfall.functions.urls import url_hash
from footfall.jobs import job
from footfall.operators.constraints import reasons
from footfall.operators.costly import (
    with_column_computed_once,
    is_small,
    repartition_across_cores,
)
from footfall.operators.ranking import ranking_order, number_rows
from footfall.operators.skew import join_dimension
from footfall.operators.views import (
    filter_by_country,
    filter_by_period,
    with_page_columns,
)
from footfall.plans.star.deletion import PURGED_BEFORE_KEY
from footfall.plans.star.devices import with_device_id
from footfall.plans.star.pages import register_urls
from footfall.rules import COUNTRY_LENGTH
from footfall.schemas import (
    DEVICES,
    EVENTS,
    FLAT_VIEWS,
    LOADED_EVENTS,
    PAGES,
    REJECTED_VIEWS,
)
from footfall.site import REPORT_COUNTRY, REPORT_END, REPORT_START
from footfall.sources.scratch import materialize
from footfall.sources.store import Store, Update
from footfall.sources.tables import read_table


def validate_views(flat_views: DataFrame) -> DataFrame:
    """Add the parsed ``view_time`` and a ``reasons`` column listing every violated rule (empty for valid views)."""
    rules = {
        "url_null": col("url").isNull(),
        "country_null": col("country").isNull(),
        "country_long": length("country") > COUNTRY_LENGTH,
        "time_unreadable": col("view_time").isNull(),
        "user_negative": col("user_id") < 0,
        "duration_negative": col("duration_ms") < 0,
    }
    return with_column_computed_once(
        flat_views, "view_time", parse_time(col("created_at"))
    ).withColumn("reasons", reasons(rules))


def rejected_views(flat_views: DataFrame) -> DataFrame:
    """Return the flat views that fail validation, with their original values and rejection ``reasons``."""
    return validate_views(flat_views).filter(col("reasons") != "").drop("view_time")


def migrate_views(
    update: Update,
    flat_views: DataFrame,
    as_of: TimeLike | None = None,
    id_range: Column | None = None,
) -> None:
    """Load flat views into the star schema: new pages first, then the typed fact rows, which keep their ids.

    A view is skipped if its id is already migrated or quarantined, or if it is valid but predates the purge cutoff.
    This prevents duplicate ids and makes reruns idempotent. ``id_range`` optionally limits which existing ids are
    checked. Raises ``ValueError`` if a bulk load has assigned one of the ids to another view.

    The flat views are read and validated once. Pages, facts and rejects are derived from that result and written
    in one update, so readers never see a view without its page.
    """
    flat_views = flat_views.select(*FLAT_VIEWS.columns)
    if is_small(flat_views):
        flat_views = repartition_across_cores(flat_views, "id")
    validated = validate_views(_find_unprocessed_views(update, flat_views, id_range))
    status = (
        when(col("is_taken"), "taken")
        .when(col("reasons") != "", "rejected")
        .otherwise("accepted")
    )
    is_accepted = col("verdict") == "accepted"
    validated = validated.withColumn("verdict", status).withColumns(
        {
            "url_hash": url_hash(col("url")),
            "created_at": when(~is_accepted, col("created_at")),
        }
    )
    if cutoff := update.positions.get(PURGED_BEFORE_KEY):
        validated = validated.filter(
            ~is_accepted | (col("view_time") >= time_literal(cutoff))
        )
    validated = materialize(validated.drop("is_taken"), divided_by="verdict")
    if update.has(EVENTS) and not validated.filter(col("verdict") == "taken").isEmpty():
        raise ValueError(
            "bulk loads into the store have taken ids of views that are not migrated yet"
        )

    update.append(REJECTED_VIEWS, validated.filter(col("verdict") == "rejected"))
    accepted = validated.filter(is_accepted).withColumns(
        {"country": upper("country"), "created_at": col("view_time")}
    )
    register_urls(update, accepted, as_of)
    views_with_page_id = join_dimension(
        accepted, update.read(PAGES).selectExpr("url_hash", "id AS page_id"), "url_hash"
    )
    update.append(EVENTS, with_device_id(views_with_page_id, update.read(DEVICES)))


def _find_unprocessed_views(
    update: Update, flat_views: DataFrame, id_range: Column | None = None
) -> DataFrame:
    """Return the views not yet migrated or quarantined. ``is_taken`` flags ids already used by a bulk-loaded row."""
    fact_ids = update.read(LOADED_EVENTS).selectExpr(
        "id", "load_id IS NOT NULL AS is_taken"
    )
    existing_ids = fact_ids.union(update.read(REJECTED_VIEWS).selectExpr("id", "false"))
    joined = flat_views.join(
        existing_ids if id_range is None else existing_ids.filter(id_range),
        "id",
        "left",
    )
    return joined.filter("is_taken IS NOT FALSE")


def migrate_new_views(
    store: Store, flat_views: DataFrame, as_of: TimeLike | None = None
) -> None:
    """Run ``migrate_views`` in its own commit."""
    with store.update() as update:
        migrate_views(update, flat_views, as_of)


def read_facts_with_url_hash(store: Store) -> DataFrame:
    """Read the store's fact table, joined to the ``url_hash`` of each row's page."""
    snapshot = store.snapshot()
    facts = with_page_columns(
        snapshot.read(EVENTS), snapshot.read(PAGES), "inner", url_hash=col("url_hash")
    )
    return facts.select(
        "id",
        "user_id",
        "page_id",
        "url_hash",
        "country",
        "device_id",
        "created_at",
        "duration_ms",
    )


def compare_rankings(
    flat_views: DataFrame, country: str, start: TimeLike, end: TimeLike
) -> DataFrame:
    """Compute each URL's user count and rank under both the flat and the star schema.

    The results differ because the star schema excludes rejected views and counts anonymous views as one user.
    """
    is_rejected = col("reasons") != ""
    visits = (
        validate_views(
            filter_by_period(filter_by_country(flat_views, country), start, end)
        )
        .groupBy("url", "user_id")
        .agg(count("*").alias("views"), count_if(is_rejected).alias("dropped"))
    )
    url_stats = visits.groupBy("url").agg(
        count("user_id").alias("flat_users"),
        count_if(col("dropped") < col("views")).alias("star_users"),
        F.sum("dropped").alias("dropped_views"),
    )
    for prefix in ("flat", "star"):
        url_stats = number_rows(
            url_stats, ranking_order(f"{prefix}_users", "url"), f"{prefix}_place"
        )
    return url_stats.withColumn(
        "star_place", when(col("star_users") > 0, col("star_place"))
    )


@job
def migrate_flat_to_star(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: str | None = None,
) -> DataFrame:
    """Migrate the flat views into typed fact rows, new pages and rejects, and return the fact table."""
    store = Store(spark, out_dir).start_from(data_dir, PAGES, DEVICES)
    migrate_new_views(store, read_table(spark, data_dir, FLAT_VIEWS), as_of)
    return read_facts_with_url_hash(store)


@job
def migration_rejects(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the flat views that fail validation, with all rejection reasons, so that they can be repaired.

    A rerun revalidates the flat table, but does not quarantine views that have since been repaired and migrated.
    """
    flat_views = read_table(spark, data_dir, FLAT_VIEWS)
    with Store(spark, out_dir).update() as update:
        migrated = update.read(LOADED_EVENTS).filter(col("load_id").isNull())
        rejected = rejected_views(flat_views).join(migrated, "id", "left_anti")
        other_source_rejects = update.read(REJECTED_VIEWS).join(
            flat_views, "id", "left_anti"
        )
        return update.replace(REJECTED_VIEWS, rejected.union(other_source_rejects))


@job
def migration_parity(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = REPORT_COUNTRY,
    start: str = REPORT_START,
    end: str = REPORT_END,
) -> DataFrame:
    """Compare page rankings before and after migration, using the same input views."""
    return compare_rankings(
        read_table(spark, data_dir, FLAT_VIEWS), country, start, end
    )
