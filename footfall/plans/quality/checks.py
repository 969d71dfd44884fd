"""Report constraint violations so that the affected rows can be fixed."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, zeroifnull

from footfall.functions.urls import url_hash
from footfall.jobs import job
from footfall.operators.constraints import (
    not_null,
    find_orphans,
    find_duplicate_keys,
    find_violations,
)
from footfall.rules import DEVICE_RULES, EVENT_LOAD_RULES, EVENT_RULES, PAGE_RULES
from footfall.schemas import (
    DEVICES,
    EVENT_LOADS,
    EVENTS,
    IMPORTED_EVENTS,
    IMPORTED_PAGES,
    ORDERS,
    PAGE_OFFERS,
    PAGES,
)
from footfall.sources.tables import read_table, read_tables


def find_key_collisions(
    pages: DataFrame, incoming_pages: DataFrame, orders: DataFrame
) -> DataFrame:
    """Find duplicate page ids and URL hashes across stored and incoming pages, and duplicate order ids."""
    key_values = {
        "page_id": pages.select("id").union(incoming_pages.select("page_id")),
        "url_hash": pages.select("url_hash").union(
            incoming_pages.select(url_hash(col("url_text")))
        ),
        "order_id": orders.select("id"),
    }
    collisions = (
        find_duplicate_keys(values.toDF("key_value"), "key_value").select(
            lit(key_name).alias("key_name"),
            col("key_value").cast("string"),
            "row_count",
        )
        for key_name, values in key_values.items()
    )
    return reduce(DataFrame.union, collisions)


def audit_star_constraints(
    views: DataFrame, pages: DataFrame, devices: DataFrame
) -> DataFrame:
    """Return one row per star schema constraint, with the number of stored rows that violate it."""

    def count_violations(
        table_name: str, df: DataFrame, counts: dict[tuple[str, str], Column]
    ) -> DataFrame:
        structs = (
            struct(*map(lit, (table_name, *constraint)), count)
            for constraint, count in counts.items()
        )
        return df.agg(array(*structs).alias("findings")).select(inline("findings"))

    results = [
        count_violations(
            EVENTS.name,
            find_orphans(views, "page_id", pages),
            {("page_id", "foreign_key"): F.count("*")},
        )
    ]
    for table_name, df, rules, unique_keys in (
        (EVENTS.name, views, EVENT_RULES, ["id"]),
        (PAGES.name, pages, PAGE_RULES, ["id", "url_hash"]),
        (DEVICES.name, devices, DEVICE_RULES, ["id", "name"]),
    ):
        violation_counts = {
            (rule.column, rule.name): count_if(rule.broken())
            for rule in (not_null("id"), *rules)
        }
        results.append(count_violations(table_name, df, violation_counts))
        for key in unique_keys:
            results.append(
                count_violations(
                    table_name,
                    find_duplicate_keys(df, key),
                    {(key, "unique"): zeroifnull(F.sum("row_count"))},
                )
            )
    return reduce(DataFrame.union, results).toDF(
        "table_name", "column_name", "rule", "broken_rows"
    )


@job
def check_star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each key and column constraint of the star schema."""
    return audit_star_constraints(*read_tables(spark, data_dir, EVENTS, PAGES, DEVICES))


@job
def check_imported_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the imported star schema that would violate each constraint of the target tables."""
    return audit_star_constraints(
        *read_tables(spark, data_dir, IMPORTED_EVENTS, IMPORTED_PAGES, DEVICES)
    )


@job
def orphan_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged fact rows that reference a nonexistent page."""
    staged_events, pages = read_tables(spark, data_dir, EVENT_LOADS, PAGES)
    return find_orphans(staged_events, "page_id", pages).select(
        "row_id", "load_id", "page_id"
    )


@job
def check_event_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every value in the staged fact rows that violates a not-null, length, range or timestamp constraint."""
    return find_violations(
        read_table(spark, data_dir, EVENT_LOADS), EVENT_LOAD_RULES, "row_id", "load_id"
    )


@job
def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that would violate a primary key or unique constraint on pages or orders."""
    return find_key_collisions(
        *read_tables(spark, data_dir, PAGES, PAGE_OFFERS, ORDERS)
    )
