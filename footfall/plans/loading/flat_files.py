"""Import and export of flat views as tab-separated text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from footfall.functions.times import format_time
from footfall.jobs import job
from footfall.operators.constraints import violates_any
from footfall.operators.views import with_device_name, with_url
from footfall.plans.loading.batches import last_used_id
from footfall.rules import FLAT_RULES
from footfall.schemas import (
    DEVICES,
    EVENTS,
    FLAT_FIELDS,
    FLAT_LINES,
    FLAT_VIEWS,
    PAGES,
    Table,
)
from footfall.sources.delimited import read_delimited, write_delimited, write_lines
from footfall.sources.scratch import new_scratch_path
from footfall.sources.store import Store
from footfall.sources.tables import conform_to_schema, read_table, read_tables

LINE_FIELDS = FLAT_VIEWS.only(*FLAT_FIELDS)
LINE_QUARANTINE = Table("line_quarantine", FLAT_LINES.columns)


def load_files(store: Store, path: str) -> None:
    """Append the valid lines under ``path`` to the flat table, and quarantine the invalid ones unchanged."""
    lines = read_delimited(store.spark, path, LINE_FIELDS, escaped=False)
    is_valid = col("is_well_formed") & ~violates_any(FLAT_RULES)
    with store.update() as update:
        # A retried task reads the same lines in the same order, so the ids are stable across retries.
        new_id = monotonically_increasing_id() + last_used_id(update, FLAT_VIEWS) + 1
        update.append(FLAT_VIEWS, lines.filter(is_valid).withColumn("id", new_id))
        update.append(LINE_QUARANTINE, lines.filter(~is_valid))


def flatten_star(views: DataFrame, pages: DataFrame, devices: DataFrame) -> DataFrame:
    """Denormalize views into the flat schema, with URL, device and time as strings. Drops views of unknown pages."""
    denormalized = with_device_name(
        with_url(views, pages, "inner"), devices
    ).withColumnRenamed("device_name", "device")
    return conform_to_schema(
        denormalized.withColumn("created_at", format_time(col("created_at"))),
        FLAT_VIEWS,
    )


@job
def load_flat_files(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files: str | None = None
) -> DataFrame:
    """Bulk-load text files of flat views, and quarantine invalid lines.

    If ``files`` is omitted, the archived lines in the data directory are restored to text files and loaded.
    """
    if files is None:
        files = new_scratch_path(spark, "lines")
        write_lines(read_table(spark, data_dir, FLAT_LINES), col("line"), files)
    store = Store(spark, out_dir)
    load_files(store, files)
    return store.read(LINE_FIELDS)


@job
def export_star_to_flat_files(
    spark: SparkSession, data_dir: str, *, files: str | None = None
) -> DataFrame:
    """Export the star schema to a new directory as denormalized text files, and read them back."""
    files = files or new_scratch_path(spark, "export")
    write_delimited(
        flatten_star(*read_tables(spark, data_dir, EVENTS, PAGES, DEVICES)), files
    )
    return read_delimited(spark, files, FLAT_VIEWS, escaped=True).select(
        *FLAT_VIEWS.columns
    )
