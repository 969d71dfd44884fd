"""Parquet tables with atomic multi-table commits.

Spark's ``overwrite`` mode deletes the old data before writing the new, and readers can see a partial
``append``. Every write here therefore goes to a new directory, and a small versioned manifest lists the
directories of each table. Publishing the next manifest is the commit. A run that fails before then leaves
only unreferenced directories, and committed data is never modified or deleted.
"""

import logging
import uuid
from collections.abc import Collection
from copy import deepcopy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_date

from footfall.operators.costly import is_small
from footfall.operators.skew import choose_num_partitions
from footfall.schemas import INPUT_TABLES, LOADED_EVENTS, LOADED_FLAT_VIEWS, Table
from footfall.sources import catalog, files
from footfall.sources.clustering import (
    CLUSTERED_BY_KEY,
    CLUSTERED_VIEWS,
    with_cluster_keys,
)
from footfall.sources.manifests import Manifest, latest_manifest, publish_manifest
from footfall.sources.scratch import new_scratch_path
from footfall.sources.tables import (
    conform_to_schema,
    has_table,
    scan_paths,
    table_paths,
)

log = logging.getLogger(__name__)

ROWS_PER_FILE = 5_000_000
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Each row group gets the smallest Bloom filter (1 KiB to 1 MiB) that fits its values. The largest always fits.
_BLOOM_FILTER_SIZING = {
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.max.bytes": 2**20,
    "parquet.block.row.count.limit": 800_000,
}
_BLOOM_FILTER_CANDIDATES = 11


class Store:
    """A set of tables under one root directory. Supports a single writer and any number of concurrent readers."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = files.qualify_path(spark, path or new_scratch_path(spark, "store"))

    def snapshot(self) -> "Snapshot":
        """Return a snapshot of the latest commit, for consistent reads across tables."""
        return Snapshot(self)

    def update(self) -> "Update":
        """Begin a transaction. As a context manager, it commits unless the block raises."""
        return Update(self)

    def read(self, table: Table) -> DataFrame:
        """Read a table as of the latest commit. Later commits do not affect the returned DataFrame."""
        return self.snapshot().read(table)

    def start_from(self, data_dir: str, *tables: Table) -> "Store":
        """Initialize each table missing from the store as a shallow clone of the one in ``data_dir``.

        The clone references the source files instead of copying them, so they must not be moved or deleted.
        """
        with self.update() as update:
            for table in tables:
                if not update.has(table):
                    if not has_table(self.spark, data_dir, table):
                        raise FileNotFoundError(f"{data_dir} has no table {table.name}")
                    update.folders[table.name] = table_paths(
                        self.spark, data_dir, table
                    )
                    source_snapshot = Store(self.spark, data_dir).snapshot()
                    if source_snapshot.layout_of(table) is CLUSTERED_VIEWS:
                        update.positions[CLUSTERED_BY_KEY] = source_snapshot.positions[
                            CLUSTERED_BY_KEY
                        ]
        return self

    def publish(self, database: str, *tables: Table) -> None:
        """Register input tables as views in a Spark catalog database. Later commits refresh the views."""
        with self.update() as update:
            for table in tables:
                catalog.publish_view(
                    self.spark,
                    database,
                    table,
                    update.folders.get(table.name, []),
                    self.path,
                )
                update.positions[f"{table.name}.database"] = database

    def compact(self, table: Table, partitions: Collection | None = None) -> None:
        """Compact the small files of a table, or of the given partitions, into larger ones."""
        table = {
            wide_table.name: wide_table
            for wide_table in (LOADED_EVENTS, LOADED_FLAT_VIEWS)
        }.get(table.name, table)
        with self.update() as update:
            update.replace(
                table, update.read(table, partitions).hint("rebalance"), partitions
            )

    def unused_folders(self, table: Table) -> list[str]:
        """List the table's superseded and uncommitted write directories. They may be deleted once no job is running."""
        live_dirs = self.snapshot().folders.get(table.name, [])
        referenced_dirs = {
            *live_dirs,
            *(directory.rpartition("/")[0] for directory in live_dirs),
        }
        root = f"{self.path}/{table.name}"
        return [
            f"{root}/{name}"
            for name in files.list_folder(self.spark, root)
            if f"{root}/{name}" not in referenced_dirs
        ]


class Snapshot:
    """A point-in-time view of a store's tables and job progress (``positions``)."""

    def __init__(self, store: Store):
        self.spark, self._path = store.spark, store.path
        self._published = latest_manifest(self.spark, self._path)
        self.folders, self.positions = deepcopy(self._published.folders), dict(
            self._published.positions
        )

    @property
    def version(self) -> int:
        """The manifest version, which equals the number of commits up to this snapshot."""
        return self._published.version

    @property
    def is_clustered(self) -> bool:
        """Whether the fact table uses the ``CLUSTERED_VIEWS`` layout."""
        return CLUSTERED_BY_KEY in self.positions

    def layout_of(self, table: Table) -> Table:
        """Return the table definition that describes the physical layout of ``table`` in this store."""
        return (
            CLUSTERED_VIEWS
            if self.is_clustered and table.name == CLUSTERED_VIEWS.name
            else table
        )

    def has(self, table: Table) -> bool:
        """Return whether the table exists in this snapshot. A missing table reads as empty."""
        return table.name in self.folders

    def read(self, table: Table, partitions: Collection | None = None) -> DataFrame:
        """Read a table, optionally pruned to the given values of its first partition column."""
        return scan_paths(self.spark, table, self._folders_of(table, partitions))

    def partitions(self, table: Table) -> set[str]:
        """Return the non-null values of a partitioned table's first partition column, as strings."""
        return {
            directory.rpartition("=")[2] for directory in self._folders_of(table, None)
        } - {_NULL_PARTITION}

    def _folders_of(self, table: Table, partitions: Collection | None) -> list[str]:
        data_dirs = self.folders.get(table.name, [])
        if partitions is None:
            return data_dirs
        partition_col = self.layout_of(table).partition_by[0]
        partition_names = {
            f"{partition_col}={_NULL_PARTITION if value is None else value}"
            for value in partitions
        }
        return [
            directory
            for directory in data_dirs
            if directory.rpartition("/")[2] in partition_names
        ]


class Update(Snapshot):
    """A transaction on a store. Reads see the snapshot it started from plus its own writes."""

    def __enter__(self) -> "Update":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None:
            self.commit()

    def append(
        self, table: Table, df: DataFrame, rows_per_file: int = ROWS_PER_FILE
    ) -> DataFrame:
        """Append ``df`` to a table and return a DataFrame that reads the newly written files."""
        write_dir = f"{self._path}/{table.name}/write=w{uuid.uuid4().hex}"
        layout = self.layout_of(table)
        if layout is CLUSTERED_VIEWS:
            df = with_cluster_keys(df)
        writer = _repartition_for_write(
            conform_to_schema(df, layout), layout
        ).write.option("maxRecordsPerFile", rows_per_file)
        writer.options(**_bloom_filter_options(layout)).parquet(
            write_dir, partitionBy=list(layout.partition_by)
        )
        written_dirs = [write_dir]
        if layout.partition_by:
            written_dirs = [
                f"{write_dir}/{name}"
                for name in files.list_folder(self.spark, write_dir)
            ]
        self.folders.setdefault(table.name, []).extend(written_dirs)
        return scan_paths(self.spark, table, written_dirs)

    def replace(
        self, table: Table, df: DataFrame, partitions: Collection | None = None
    ) -> DataFrame:
        """Overwrite a table, or the given partitions, and return a DataFrame that reads the newly written files."""
        superseded_dirs = set(self._folders_of(table, partitions))
        written_df = self.append(table, df)
        self.folders[table.name] = [
            path for path in self.folders[table.name] if path not in superseded_dirs
        ]
        return written_df

    def drop(self, *tables: Table) -> None:
        """Remove tables from the manifest without deleting their data files."""
        for table in tables:
            self.folders.pop(table.name, None)

    def commit(self) -> None:
        """Commit all changes atomically. Raises ``FileExistsError`` if a concurrent update committed first."""
        if (self.folders, self.positions) != (
            self._published.folders,
            self._published.positions,
        ):
            manifest = Manifest(
                self._published.version + 1,
                deepcopy(self.folders),
                dict(self.positions),
            )
            publish_manifest(self.spark, self._path, manifest)
            previous_manifest, self._published = self._published, manifest
            log.info("committed version %d of %s", manifest.version, self._path)
            self._refresh_names(previous_manifest)

    def _refresh_names(self, previous_manifest: Manifest) -> None:
        for name, data_dirs in self.folders.items():
            database = self.positions.get(f"{name}.database")
            needs_refresh = database and data_dirs != previous_manifest.folders.get(
                name
            )
            if needs_refresh and not catalog.has_name_conflict(
                self.spark, database, INPUT_TABLES[name], self._path
            ):
                catalog.publish_view(
                    self.spark, database, INPUT_TABLES[name], data_dirs, self._path
                )


def _bloom_filter_options(table: Table) -> dict:
    options = dict(_BLOOM_FILTER_SIZING) if table.lookup_by else {}
    for column in table.lookup_by:
        options[f"parquet.bloom.filter.enabled#{column}"] = True
        options[f"parquet.bloom.filter.candidates.number#{column}"] = (
            _BLOOM_FILTER_CANDIDATES
        )
    return options


def _repartition_for_write(df: DataFrame, table: Table) -> DataFrame:
    """Repartition by the partition columns to avoid small files, while splitting large partitions across tasks."""
    if table.sort_by:
        sort_cols = [*table.partition_by, *table.sort_by]
        return df.repartitionByRange(
            choose_num_partitions(df), *sort_cols
        ).sortWithinPartitions(*sort_cols)
    if not table.partition_by:
        return df
    if not is_small(df):
        return df.hint("rebalance", *table.partition_by)
    # A small input would be coalesced into one task that writes every file, so assign table partitions round-robin.
    partition_col = table.partition_by[0]
    partition_id = (
        unix_date(partition_col)
        if table.columns[partition_col] == "date"
        else F.hash(partition_col)
    )
    return df.repartitionById(
        df.sparkSession.sparkContext.defaultParallelism, partition_id
    )
