"""Materialize intermediate results in the shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from footfall.session import is_local
from footfall.sources.files import resolve_hadoop_path, delete_on_exit

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_active_scratch_dir: ContextVar[str | None] = ContextVar("open_scratch", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If it is unset, only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/footfall/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Direct ``materialize`` output to a new scratch directory that is deleted when the block exits.

    DataFrames built inside the block must be consumed inside it.
    """
    scratch_dir = new_scratch_path(spark, "scratch")
    token = _active_scratch_dir.set(scratch_dir)
    try:
        yield
    finally:
        _active_scratch_dir.reset(token)
        fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


def materialize(
    rows: DataFrame,
    options: Mapping[str, str] | None = None,
    divided_by: str | None = None,
) -> DataFrame:
    """Write ``rows`` to Parquet with the given writer ``options`` and read them back.

    This truncates the lineage and gives downstream joins the actual size instead of an estimate. The
    output is partitioned by ``divided_by``, if given, so filters on that column prune partitions. The files
    are deleted when the enclosing ``scratch_space`` exits or, without one, when the application exits.
    """
    spark = rows.sparkSession
    scratch_dir = _active_scratch_dir.get()
    path = (
        f"{scratch_dir}/{uuid.uuid4().hex}"
        if scratch_dir
        else new_scratch_path(spark, "step")
    )
    rows.write.options(**(options or {})).parquet(path, partitionBy=divided_by)
    if not scratch_dir:
        delete_on_exit(spark, path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    return materialized_df.select(*rows.columns) if divided_by else materialized_df


def materialize_with_aggregates(rows: DataFrame, *aggregates: Column) -> tuple:
    """Materialize ``rows`` and return the resulting DataFrame followed by the value of each aggregate over it."""
    materialized_df = materialize(rows)
    return materialized_df, *materialized_df.agg(*aggregates).collect()[0]
