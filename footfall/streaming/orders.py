"""Streaming job that republishes the order report as orders arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from footfall.jobs import job
from footfall.plans.orders.figures import summarize_orders
from footfall.plans.orders.reports import (
    REPORT_FILE,
    publish_report,
    read_report,
    record_run,
    order_report_lines,
)
from footfall.schemas import ORDERS
from footfall.sources.files import exists
from footfall.sources.store import Store, Update
from footfall.sources.tables import literal_rows
from footfall.streaming.feeds import process_available_data
from footfall.streaming.sink import store_writer


def order_report_writer(orders: DataFrame, store: Store) -> DataStreamWriter:
    """After each micro-batch, record the cumulative order metrics and publish the report to the store's directory."""

    def publish_batch(update: Update, metrics_df: DataFrame) -> None:
        publish_report(
            record_run(update, metrics_df),
            order_report_lines(),
            f"{store.path}/{REPORT_FILE}",
        )

    return store_writer(
        summarize_orders(orders), store, "order_report", publish_batch, "complete"
    )


@job
def stream_order_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Update the four-line order report as orders arrive."""
    store = Store(spark, out_dir)
    report_path = f"{store.path}/{REPORT_FILE}"
    process_available_data(
        store,
        order_report_writer,
        ORDERS.only("id", "amount", "status"),
        data_dir,
        inbox,
    )
    if not exists(spark, report_path):
        publish_report(
            summarize_orders(literal_rows(spark, ORDERS)),
            order_report_lines(),
            report_path,
        )
    return read_report(spark, report_path)
