"""Ingest orders from a feed of loosely typed JSON records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    max_by,
    pmod,
    struct,
    when,
)

from footfall.functions.amounts import BOUNDED_AMOUNT_TYPE, to_amount, total
from footfall.functions.records import number_text, parse_record, string_value
from footfall.jobs import job
from footfall.operators.costly import is_small, repartition_across_cores
from footfall.operators.ordered import OrderedGroups
from footfall.operators.ranking import split_into_ranges
from footfall.operators.skew import find_hot_keys
from footfall.plans.orders.figures import valid_order_metrics, with_paid_amount
from footfall.schemas import ORDER_FEED, Table
from footfall.sources.scratch import materialize, materialize_with_aggregates
from footfall.sources.store import Store, Update
from footfall.sources.tables import read_table

RECORD_KEYS = ("id", "user", "amount", "status")

LATEST_ORDERS = Table(
    "latest_orders",
    {
        "id": "bigint",
        "seq": "bigint",
        "user_name": "string",
        "amount_value": BOUNDED_AMOUNT_TYPE,
        "status": "string",
        "shelf": "int",
    },
    partition_by=("shelf",),
)
FEED_QUARANTINE = Table(
    "order_feed_quarantine", {**ORDER_FEED.columns, "problem": "string"}
)

# Blocks of consecutive ids share a partition (``shelf``), so updates to recent orders rewrite few partitions.
ID_BLOCK_SIZE = 2**22
NUM_BUCKETS = 1024


def parse_feed_records(feed: DataFrame) -> DataFrame:
    """Parse the feed into the orders schema, plus ``seq``. Values of the wrong JSON type become null.

    ``problem`` is ``malformed`` if the payload is not a single JSON object, and ``no_id`` if the object has
    no integer id. Only these invalid rows retain their ``payload``.
    """
    record = col("record")
    order_id = number_text(record["id"]).try_cast("bigint")
    error_reason = when(record.isNull(), "malformed").when(order_id.isNull(), "no_id")
    if is_small(feed):
        feed = repartition_across_cores(feed, "seq")
    return feed.withColumn("record", parse_record(col("payload"), RECORD_KEYS)).select(
        "seq",
        order_id.alias("id"),
        string_value(record["user"]).alias("user_name"),
        coalesce(number_text(record["amount"]), string_value(record["amount"])).alias(
            "amount"
        ),
        string_value(record["status"]).alias("status"),
        error_reason.alias("problem"),
        when(error_reason.isNotNull(), col("payload")).alias("payload"),
    )


def _quarantine_records(update: Update, records: DataFrame) -> None:
    update.append(
        FEED_QUARANTINE, records.join(update.read(FEED_QUARANTINE), "seq", "left_anti")
    )


def summarize_feed(store: Store, feed: DataFrame) -> DataFrame:
    """Aggregate all records into one row of order report metrics, and quarantine malformed payloads."""
    records = materialize(parse_feed_records(feed))
    is_malformed = col("problem") == "malformed"
    with store.update() as update:
        _quarantine_records(update, records.filter(is_malformed))
    metrics = with_paid_amount(records).agg(
        count("*").alias("records"),
        count_if(is_malformed).alias("malformed"),
        *valid_order_metrics(),
    )
    return metrics.withColumnRenamed("valid_count", "valid_orders")


def upsert_orders(update: Update, feed: DataFrame) -> None:
    """Upsert the record with the highest ``seq`` per order. This is idempotent and independent of arrival order."""
    bucket = pmod(expr(f"id div {ID_BLOCK_SIZE}"), lit(NUM_BUCKETS))
    records, affected_buckets = materialize_with_aggregates(
        parse_feed_records(feed).withColumn("shelf", bucket), collect_set("shelf")
    )
    _quarantine_records(update, records.filter(col("problem").isNotNull()))

    amount = to_amount(col("amount")).try_cast(BOUNDED_AMOUNT_TYPE)
    valid_records = records.filter(col("problem").isNull()).withColumn(
        "amount_value", amount
    )
    versions = update.read(LATEST_ORDERS, affected_buckets).union(
        valid_records.select(*LATEST_ORDERS.columns)
    )
    latest = (
        versions.groupBy("id")
        .agg(max_by(struct("*"), "seq").alias("order"))
        .select("order.*")
    )
    update.replace(LATEST_ORDERS, latest, affected_buckets)


def count_status_changes(feed: DataFrame) -> DataFrame:
    """Aggregate status transitions by previous and new status. ``from_status`` is null for an order's first status."""
    records = materialize(
        parse_feed_records(feed).select("id", "seq", "status", "amount")
    ).dropna(subset=["id", "status"])
    history = (
        OrderedGroups.of(records, "id", ["seq"], find_hot_keys(records, "id"))
        .with_neighbours("status")
        .rows()
    )
    from_status = col("previous_status")
    to_status = col("status")
    return (
        history.filter(~from_status.eqNullSafe(to_status))
        .groupBy(from_status.alias("from_status"), to_status.alias("to_status"))
        .agg(
            count("*").alias("changes"),
            count_distinct("id").alias("orders"),
            total(to_amount(col("amount"))).alias("total_amount"),
        )
    )


@job
def order_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and total amounts for the feed's order status transitions, such as paid to refunded."""
    return count_status_changes(read_table(spark, data_dir, ORDER_FEED))


@job
def order_report_from_records(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Compute the count, total and average of the valid orders in the JSON feed."""
    return summarize_feed(
        Store(spark, out_dir), read_table(spark, data_dir, ORDER_FEED)
    )


@job
def merge_order_updates(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    increments: int = 3,
) -> DataFrame:
    """Incrementally upsert the order feed into a table of each order's latest state."""
    store = Store(spark, out_dir)
    feed = read_table(spark, data_dir, ORDER_FEED)
    for batch_filter in split_into_ranges(feed, "seq", increments):
        with store.update() as update:
            upsert_orders(update, feed.filter(batch_filter))
    return store.read(LATEST_ORDERS).drop("shelf")
