"""Order validation and aggregate metrics.

An order is valid if its status is exactly ``paid`` and its amount is a positive number. Each row counts as an
order: ids are not validated or deduplicated. The legacy net total also includes negative amounts, which reduce it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from footfall.functions.amounts import format_amount, safe_divide, to_amount, total
from footfall.jobs import job
from footfall.operators.costly import with_column_computed_once
from footfall.schemas import ORDERS
from footfall.sources.scratch import materialize
from footfall.sources.tables import read_table

PAID = "paid"


def with_paid_amount(orders: DataFrame) -> DataFrame:
    """Add ``paid_amount``: the numeric amount, of any sign, for paid orders, and null otherwise."""
    return orders.withColumn(
        "paid_amount", when(col("status") == PAID, to_amount(col("amount")))
    )


def valid_orders(orders: DataFrame) -> DataFrame:
    """Return the paid orders with a positive amount, adding ``paid_amount``."""
    paid_orders = with_column_computed_once(
        orders.filter(col("status") == PAID), "paid_amount", to_amount(col("amount"))
    )
    return paid_orders.filter(col("paid_amount") > 0)


def valid_order_metrics() -> list[Column]:
    """Return ``valid_count``, ``total_paid`` and ``avg_amount`` aggregates over ``paid_amount``, all 0 on empty input."""
    valid_amount = when(col("paid_amount") > 0, col("paid_amount"))
    return [
        count(valid_amount).alias("valid_count"),
        total(valid_amount).alias("total_paid"),
        safe_divide(total(valid_amount), count(valid_amount)).alias("avg_amount"),
    ]


def summarize_orders(orders: DataFrame) -> DataFrame:
    """Compute one row of metrics for both reports in a single pass. ``orders`` may be a streaming DataFrame."""
    metrics = with_paid_amount(orders).agg(
        count("*").alias("input_count"),
        *valid_order_metrics(),
        total(col("paid_amount")).alias("net_paid_total")
    )
    return metrics.withColumn("difference", col("total_paid") - col("net_paid_total"))


def summarize_buyers(orders: DataFrame) -> DataFrame:
    """Compute valid order metrics per buyer, with each buyer's share of the total."""
    by_buyer = with_paid_amount(orders).groupBy("user_name")
    buyer_metrics = materialize(
        by_buyer.agg(count("*").alias("order_count"), *valid_order_metrics())
    )
    return buyer_metrics.withColumn(
        "paid_share",
        safe_divide(col("total_paid"), buyer_metrics.agg(F.sum("total_paid")).scalar()),
    )


def judge_orders(orders: DataFrame) -> DataFrame:
    """Add each order's parsed amount, formatted amount and ``verdict``: the first failed check, or ``valid``."""
    amount = col("amount")
    status = col("status")
    amount_value = col("amount_value")
    validation_result = (
        when(status.isNull() | amount.isNull(), "missing_field")
        .when(status != PAID, "not_paid")
        .when(amount_value.isNull(), "not_numeric")
        .when(amount_value <= 0, "not_positive")
        .otherwise("valid")
    )
    parsed_orders = orders.withColumn("amount_value", to_amount(amount))
    return parsed_orders.withColumns(
        {"amount_text": format_amount(amount_value), "verdict": validation_result}
    )


@job
def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order with its parsed amount and validation result."""
    return judge_orders(read_table(spark, data_dir, ORDERS))


@job
def filter_valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders included in the report: paid, with a positive numeric amount."""
    return valid_orders(read_table(spark, data_dir, ORDERS))


@job
def order_totals_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order report metrics for each buyer, with their share of the total."""
    return summarize_buyers(read_table(spark, data_dir, ORDERS))
