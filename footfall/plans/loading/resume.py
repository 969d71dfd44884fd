"""A resumable bulk load that commits in batches, so a restart only repeats the interrupted batch."""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from footfall.jobs import job
from footfall.operators.ranking import split_into_ranges
from footfall.operators.skew import join_dimension
from footfall.plans.loading.batches import (
    EVENT_LEDGER,
    Loads,
    judge_event_loads,
    with_typed_time,
    write_loads,
)
from footfall.schemas import EVENT_LOADS, LOADED_EVENTS, PAGES
from footfall.sources.store import Store, Update
from footfall.sources.tables import read_table


def stage_pending_batches(
    store: Store, incoming: DataFrame, waves: int
) -> Iterator[Update]:
    """Stage the loads missing from the ledger in up to ``waves`` batches, yielding each for the caller to commit.

    Rows and their ledger entries are committed atomically, so neither is visible without the other.
    """
    update = store.update()
    pending = join_dimension(
        incoming, update.read(EVENT_LEDGER).select("load_id"), "load_id", "left_anti"
    )
    # The validation results determine which rows are written, so there is no need to join the ledger again.
    loads = Loads(
        with_typed_time(incoming),
        judge_event_loads(pending, update.read(PAGES)).verdicts,
    )
    for batch_filter in split_into_ranges(loads.verdicts, "load_id", waves):
        write_loads(update, LOADED_EVENTS, loads.filter(batch_filter))
        yield update


def load_pending(store: Store, incoming: DataFrame, waves: int) -> None:
    """Write every valid load exactly once, even across interruptions and reruns."""
    for batch in stage_pending_batches(store, incoming, waves):
        batch.commit()


def simulate_interrupted_load(store: Store, incoming: DataFrame, waves: int) -> None:
    """Commit the first batch, then simulate a crash between the write and the commit of the second."""
    staged_batches = stage_pending_batches(store, incoming, waves)
    for batch in islice(staged_batches, 1):
        batch.commit()
    next(staged_batches, None)


def audit_loads(store: Store) -> DataFrame:
    """Return each load in the ledger with its actual row count in the fact table."""
    snapshot = store.snapshot()
    loaded_events = snapshot.read(LOADED_EVENTS).filter(col("load_id").isNotNull())
    stored_counts = loaded_events.groupBy("load_id").agg(
        count("*").alias("rows_stored")
    )
    ledger_entries = snapshot.read(EVENT_LEDGER).select(
        "load_id", "rows_offered", "outcome"
    )
    return ledger_entries.join(stored_counts, "load_id", "left").fillna(
        0, "rows_stored"
    )


@job
def resume_event_loads(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    waves: int = 3,
    drill: bool = True
) -> DataFrame:
    """Load pending fact rows in up to ``waves`` resumable batches, and reconcile the table against the ledger.

    If ``drill`` is set, the job tests recovery: it abandons the second batch between write and commit,
    resumes the load, and then runs once more, which must be a no-op.
    """
    store = Store(spark, out_dir).start_from(data_dir, PAGES)
    incoming = read_table(spark, data_dir, EVENT_LOADS)
    if drill:
        simulate_interrupted_load(store, incoming, waves)
        load_pending(store, incoming, waves)
    load_pending(store, incoming, waves)
    return audit_loads(store)
