"""Exactly-once delivery of micro-batches to a store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from footfall.sources.scratch import scratch_space
from footfall.sources.store import Store, Update


def store_writer(
    stream_df: DataFrame,
    store: Store,
    name: str,
    apply_batch: Callable[[Update, DataFrame], object],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that calls ``apply_batch`` per micro-batch and commits its changes atomically with the batch id.

    After a failure Spark reruns the last batch. Writes are idempotent because committed batch ids are skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space(store.spark), store.update() as update:
            if batch_id > update.positions.get(name, -1):
                apply_batch(update, batch_df)
                update.positions[name] = batch_id
            else:
                # Stateful operators commit their state only when the batch is consumed.
                batch_df.write.format("noop").mode("append").save()

    checkpoint_dir = f"{store.path}/progress/{name}"
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process_batch)
    )
