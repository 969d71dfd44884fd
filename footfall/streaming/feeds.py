"""Run a streaming query over all available data, from an inbox directory or a replayed table."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, lit, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.operators.ranking import split_into_ranges
from footfall.schemas import Table
from footfall.session import SHUFFLE_PARTITIONS_SETTING, configured, shuffle_partitions
from footfall.sources import files
from footfall.sources.scratch import materialize_with_aggregates
from footfall.sources.store import Store
from footfall.sources.tables import read_table

REPLAY_BATCHES = 3
# Cap the micro-batch size per core, so a failure while processing a backlog only repeats one batch.
BATCH_BYTES_PER_CORE = 256 * 2**20
# Replay files are read once, so skip dictionary encoding. Small row groups let all cores read in parallel.
_REPLAY_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": 100_000,
    "parquet.enable.dictionary": False,
}
STATE_PARTITIONS_SETTING = "spark.footfall.statePartitions"
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

WriterFactory = Callable[[DataFrame, Store], DataStreamWriter]


def read_inbox(spark: SparkSession, inbox: str, table: Table) -> DataFrame:
    """Stream the Parquet files under ``inbox``, recursively, using the table's schema."""
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    # By default Spark ignores files more than a week older than the newest file it has seen.
    options = {
        "recursiveFileLookup": True,
        "maxBytesPerTrigger": batch_bytes,
        "maxFileAge": "36500d",
    }
    return spark.readStream.schema(table.ddl).options(**options).parquet(inbox)


def state_partitions(spark: SparkSession) -> int:
    """Return the number of state store partitions for a new query: the configured value, or one per core.

    The number is fixed once the query first starts. Each partition adds a commit per micro-batch, so the
    shuffle partition count of batch jobs is too high. It is the default only with dynamic allocation,
    where the cluster may not have scaled up yet.
    """
    uses_dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false") == "true"
    )
    default = (
        shuffle_partitions(spark)
        if uses_dynamic_allocation
        else spark.sparkContext.defaultParallelism
    )
    return int(spark.conf.get(STATE_PARTITIONS_SETTING, str(default)))


@contextmanager
def running(spark: SparkSession, writer: DataStreamWriter) -> Iterator[StreamingQuery]:
    """Start a streaming query and stop it on exit. State is kept off-heap in RocksDB unless configured otherwise."""
    defaults = {
        key: value
        for key, value in _STATE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    with configured(
        spark, {**defaults, SHUFFLE_PARTITIONS_SETTING: str(state_partitions(spark))}
    ):
        query = writer.start()
    try:
        yield query
    finally:
        query.stop()


def process_available_data(
    store: Store,
    writer_factory: WriterFactory,
    table: Table,
    data_dir: str,
    inbox: str | None,
) -> None:
    """Process new files in ``inbox``, or replay the table from ``data_dir`` if ``inbox`` is ``None``."""
    if inbox is None:
        replay(store, writer_factory, table, read_table(store.spark, data_dir, table))
        return
    with running(
        store.spark, writer_factory(read_inbox(store.spark, inbox, table), store)
    ) as query:
        query.processAllAvailable()


def replay(
    store: Store, writer_factory: WriterFactory, table: Table, df: DataFrame
) -> None:
    """Replay ``df`` unchanged through a stream, batched by ranges of its first column, the arrival id.

    The query is stopped before the last batch and restarted from its checkpoint, so every replay also
    exercises recovery. Rerunning on the same store delivers any pending batches and any rows added to
    the table since. Raises ``ValueError`` if previously replayed rows were deleted or modified.
    """
    spark = store.spark
    replay_dir = f"{store.path}/replays/{writer_factory.__name__}"
    outbox = f"{replay_dir}/waiting"
    inbox = f"{replay_dir}/delivered"
    files.make_folder(spark, inbox)
    replay_ids = files.list_folder(spark, outbox)
    if replay_ids:
        df = _find_new_rows(
            df,
            spark.read.schema(table.ddl).parquet(
                outbox, inbox, recursiveFileLookup=True
            ),
        )
    staging_dir = f"{replay_dir}/draft-{uuid.uuid4().hex}"
    range_filters = split_into_ranges(df, df.columns[0], REPLAY_BATCHES)
    batch_index = coalesce(
        *(when(in_range, index) for index, in_range in enumerate(range_filters)), lit(0)
    )
    df.withColumn("batch", batch_index).write.options(
        **_REPLAY_WRITE_OPTIONS
    ).partitionBy("batch").parquet(staging_dir)
    replay_ids.append(f"{len(replay_ids):06d}")
    files.rename(spark, staging_dir, f"{outbox}/{replay_ids[-1]}")

    batches = [
        f"{replay_id}/{batch}"
        for replay_id in replay_ids
        for batch in files.list_folder(spark, f"{outbox}/{replay_id}")
    ]
    writer = writer_factory(read_inbox(spark, inbox, table), store)
    for run_batches in (batches[:-1], batches[-1:]):
        with running(spark, writer) as query:
            query.processAllAvailable()
            for batch in run_batches:
                files.rename(spark, f"{outbox}/{batch}", f"{inbox}/{batch}")
                query.processAllAvailable()


def _find_new_rows(df: DataFrame, replayed_df: DataFrame) -> DataFrame:
    new_df, new_count = materialize_with_aggregates(
        df.exceptAll(replayed_df), count("*")
    )
    if replayed_df.count() + new_count != df.count():
        raise ValueError(
            "rows that were replayed into this store have since changed or gone; use a new store"
        )
    return new_df


def deduplicate_within_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate each Arrow batch by ``keys``, because a streaming ``dropDuplicates`` shuffles all of its input."""

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = (
                pa.table(batch)
                .select(keys)
                .append_column("_row", pa.array(np.arange(len(batch))))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return df.mapInArrow(keep_first_per_key, df.schema)
