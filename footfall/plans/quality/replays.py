"""Deduplicate views and detect duplicate loads and orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from footfall.functions.amounts import total
from footfall.jobs import job
from footfall.operators.skew import join_dimension
from footfall.plans.orders.figures import with_paid_amount
from footfall.schemas import (
    EVENT_LOADS,
    FLAT_FIELDS,
    FLAT_LOADS,
    FLAT_VIEWS,
    LOAD_KEYS,
    ORDERS,
    Table,
)
from footfall.sources.scratch import materialize
from footfall.sources.store import Store
from footfall.sources.tables import read_table

CLEANED_VIEWS = Table("cleaned_views", {**FLAT_VIEWS.columns, "copies": "bigint"})


def deduplicate_views(flat_views: DataFrame) -> DataFrame:
    """Deduplicate views on all columns except ``id``, keeping the lowest id and counting the ``copies``."""
    deduplicated = flat_views.groupBy(*FLAT_FIELDS).agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )
    return deduplicated.select(*CLEANED_VIEWS.columns)


def find_duplicate_loads(staged_rows: DataFrame) -> DataFrame:
    """Find loads with the same rows, in any order, as a load with a lower id, and report the lowest matching id.

    Loads are fingerprinted by row count and the sum of their 64-bit row hashes, which avoids collecting
    loads or joining them pairwise. The collision probability for two different loads is about 1 in 2**64.
    """
    row_json = to_json(struct(*staged_rows.drop(*LOAD_KEYS).columns))
    loads = staged_rows.groupBy("load_id").agg(
        count("*").alias("rows_offered"),
        concat_ws(
            ":", count("*"), F.sum(xxhash64(row_json).cast("decimal(28,0)"))
        ).alias("fingerprint"),
    )
    loads = materialize(loads)
    first_loads = loads.groupBy("fingerprint").agg(
        F.min("load_id").alias("first_load_id")
    )
    duplicates = join_dimension(loads, first_loads, "fingerprint").filter(
        col("load_id") > col("first_load_id")
    )
    return duplicates.select("load_id", "first_load_id", "rows_offered")


def find_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Find duplicate order ids. ``overcounted`` is the sum of an id's valid amounts minus the largest one."""
    valid_amount = when(col("paid_amount") > 0, col("paid_amount"))
    by_order_id = with_paid_amount(orders.filter(col("id").isNotNull())).groupBy("id")
    counts = by_order_id.agg(
        count("*").alias("row_count"),
        count(valid_amount).alias("valid_count"),
        (total(valid_amount) - zeroifnull(F.max(valid_amount))).alias("overcounted"),
    )
    return counts.filter(col("row_count") > 1)


@job
def repeated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged loads that duplicate another load's rows, which the loaders would otherwise ingest twice."""
    flat_duplicates, event_duplicates = (
        find_duplicate_loads(read_table(spark, data_dir, table)).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table in (FLAT_LOADS, EVENT_LOADS)
    )
    return flat_duplicates.union(event_duplicates)


@job
def repeated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order ids and the amount by which each inflates the report total."""
    return find_duplicate_orders(read_table(spark, data_dir, ORDERS))


@job
def drop_replayed_views(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write a copy of the flat table without the duplicates caused by re-sent views and rerun loads."""
    with Store(spark, out_dir).update() as update:
        return update.replace(
            CLEANED_VIEWS, deduplicate_views(read_table(spark, data_dir, FLAT_VIEWS))
        )
