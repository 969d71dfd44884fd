"""Streaming jobs that validate, migrate or deduplicate individual page views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, struct, to_json, unhex
from pyspark.sql.streaming import DataStreamWriter

from footfall.jobs import job
from footfall.operators.ranking import within_id_range
from footfall.operators.views import with_device_name
from footfall.plans.loading.batches import check_event_rows, with_typed_time
from footfall.plans.star.migration import migrate_views, read_facts_with_url_hash
from footfall.schemas import DEVICES, EVENT_LOADS, FLAT_FIELDS, FLAT_VIEWS, PAGES, Table
from footfall.sources.store import Store, Update
from footfall.streaming.feeds import process_available_data, deduplicate_within_batches
from footfall.streaming.sink import store_writer

INGESTED_EVENTS = Table(
    "ingested_events",
    {
        "row_id": "bigint",
        "user_id": "bigint",
        "url_text": "string",
        "country": "string",
        "device_name": "string",
        "created_at": "timestamp_ntz",
        "duration_ms": "bigint",
    },
)
EVENT_QUARANTINE = Table("event_quarantine", EVENT_LOADS.columns)
DEDUPLICATED_VIEWS = Table("first_copies", FLAT_VIEWS.columns)


def ingest_writer(waiting_rows: DataFrame, store: Store) -> DataStreamWriter:
    """Validate each fact row. Store valid rows with URL and device name, and quarantine invalid rows unchanged."""

    def ingest_batch(update: Update, batch_df: DataFrame) -> None:
        checked_df = check_event_rows(batch_df, update.read(PAGES))
        valid_df = with_typed_time(checked_df.filter("NOT is_bad"))
        update.append(INGESTED_EVENTS, with_device_name(valid_df, update.read(DEVICES)))
        update.append(EVENT_QUARANTINE, checked_df.filter("is_bad"))

    return store_writer(waiting_rows, store, "ingest", ingest_batch)


def migration_writer(flat_views: DataFrame, store: Store) -> DataStreamWriter:
    """Migrate each micro-batch into the store's star schema. A page keeps the id assigned in its first batch."""

    def migrate_batch(update: Update, batch_df: DataFrame) -> None:
        migrate_views(update, batch_df, id_range=within_id_range(batch_df))

    return store_writer(flat_views, store, "migration", migrate_batch)


def first_copies_writer(flat_views: DataFrame, store: Store) -> DataStreamWriter:
    """Deduplicate views on all columns except ``id``, keeping the first regardless of how late duplicates arrive.

    Spark's state store holds a SHA-256 digest of each view seen, so a batch neither reads nor rewrites stored views.
    """
    digest = unhex(sha2(to_json(struct(*FLAT_FIELDS)), 256))
    deduped_df = (
        deduplicate_within_batches(flat_views, list(FLAT_FIELDS))
        .withColumn("digest", digest)
        .dropDuplicates(["digest"])
    )
    return store_writer(
        deduped_df,
        store,
        "first_copies",
        lambda update, batch_df: update.append(DEDUPLICATED_VIEWS, batch_df),
    )


@job
def stream_ingest_events(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    inbox: str | None = None
) -> DataFrame:
    """Validate incoming fact rows, enrich them with URL and device name, and store each exactly once."""
    store = Store(spark, out_dir).start_from(data_dir, PAGES, DEVICES)
    process_available_data(store, ingest_writer, EVENT_LOADS, data_dir, inbox)
    return store.read(INGESTED_EVENTS)


@job
def stream_migrate_views(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    inbox: str | None = None
) -> DataFrame:
    """Load a stream of flat views into the star schema, inserting new pages as they appear."""
    store = Store(spark, out_dir).start_from(data_dir, PAGES, DEVICES)
    process_available_data(store, migration_writer, FLAT_VIEWS, data_dir, inbox)
    return read_facts_with_url_hash(store)


@job
def stream_drop_replays(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    inbox: str | None = None
) -> DataFrame:
    """Deduplicate a stream of flat views, including those that producers resend under new ids."""
    store = Store(spark, out_dir)
    process_available_data(store, first_copies_writer, FLAT_VIEWS, data_dir, inbox)
    return store.read(DEDUPLICATED_VIEWS)
