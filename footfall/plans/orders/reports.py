"""Publish the two plain-text order reports and record metrics in the run history."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    format_string,
    lit,
    posexplode,
    regexp_extract_all,
    substring_index,
    when,
)

from footfall.functions.amounts import (
    TOTAL_TYPE,
    format_amount,
    format_average,
    format_plain,
)
from footfall.functions.times import resolve_load_time
from footfall.jobs import job
from footfall.plans.orders.figures import summarize_orders
from footfall.schemas import ORDERS, Table
from footfall.sources.files import write_text_atomically
from footfall.sources.store import Store, Update
from footfall.sources.tables import read_table

log = logging.getLogger(__name__)

REPORT_FILE = "report.txt"

ORDER_RUNS = Table(
    "order_runs",
    {
        "run_at": "timestamp_ntz",
        "input_count": "bigint",
        "valid_count": "bigint",
        "total_paid": TOTAL_TYPE,
        "avg_amount": "double",
        "net_paid_total": TOTAL_TYPE,
        "difference": TOTAL_TYPE,
    },
)


def order_report_lines() -> Column:
    """Return an array column that formats a ``summarize_orders`` row as the four-line order report."""
    valid_count = col("valid_count")
    total_paid = col("total_paid")
    return array(
        lit("Start report"),
        format_string("Valid orders: %s", valid_count),
        format_string("Total paid: %s", format_amount(total_paid)),
        format_string(
            "Avg amount: %s",
            when(valid_count > 0, format_average(total_paid, valid_count)).otherwise(
                "N/A"
            ),
        ),
    )


def net_total_lines() -> Column:
    """Return an array column that formats a ``summarize_orders`` row as the one-line legacy report."""
    return array(format_string("Total paid = %s", format_plain(col("net_paid_total"))))


def record_run(update: Update, metrics: DataFrame) -> DataFrame:
    """Append one row of metrics to the run history and return it as read back from storage."""
    return update.append(
        ORDER_RUNS, metrics.withColumn("run_at", resolve_load_time())
    ).drop("run_at")


def publish_report(metrics: DataFrame, lines: Column, path: str) -> None:
    """Render one row of metrics and write it atomically to ``path``. On failure, the previous report is preserved."""
    [row] = metrics.withColumn("lines", lines).collect()
    write_text_atomically(
        metrics.sparkSession,
        path,
        "".join(f"{line}\n" for line in row.lines),
        replace=True,
    )
    log.info(
        "published %s: %d orders, %d valid, total %s, average %s",
        path,
        row.input_count,
        row.valid_count,
        row.total_paid,
        row.avg_amount,
    )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a published report as rows of ``line_no`` (one-based) and ``line``."""
    lines = regexp_extract_all("value", lit("(.*)\n"))
    numbered_lines = spark.read.text(path, wholetext=True).select(posexplode(lines))
    return numbered_lines.selectExpr("pos + 1 AS line_no", "col AS line")


def report_orders(store: Store, orders: DataFrame, path: str) -> DataFrame:
    """Validate ``orders``, record the run, publish the four-line report at ``path`` and read it back.

    The report is replaced last, so a failed run leaves the previous report intact.
    """
    with store.update() as update:
        metrics = record_run(update, summarize_orders(orders))
    publish_report(metrics, order_report_lines(), path)
    return read_report(store.spark, path)


def report_net_total(orders: DataFrame, path: str) -> DataFrame:
    """Publish the one-line net total report at ``path``, then read back the total and the line."""
    publish_report(summarize_orders(orders), net_total_lines(), path)
    net_total = substring_index("line", " ", -1).cast(TOTAL_TYPE)
    return read_report(orders.sparkSession, path).select(
        net_total.alias("total_paid"), "line"
    )


@job
def order_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    report_path: str | None = None,
) -> DataFrame:
    """Publish the count, total and average of the valid orders as a four-line report."""
    store = Store(spark, out_dir)
    return report_orders(
        store,
        read_table(spark, data_dir, ORDERS),
        report_path or f"{store.path}/{REPORT_FILE}",
    )


@job
def paid_total_report(
    spark: SparkSession, data_dir: str, *, report_path: str | None = None
) -> DataFrame:
    """Publish the legacy one-line report: the net total of paid orders, including negative amounts."""
    path = report_path or f"{Store(spark).path}/{REPORT_FILE}"
    return report_net_total(read_table(spark, data_dir, ORDERS), path)


@job
def order_run_metrics(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Append this run's order metrics to the history, including the difference between the validated and net totals."""
    with Store(spark, out_dir).update() as update:
        return record_run(update, summarize_orders(read_table(spark, data_dir, ORDERS)))
