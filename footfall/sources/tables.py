"""Read input tables and build literal DataFrames, always with an explicit schema."""

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, struct

from footfall.schemas import Table
from footfall.sources.files import exists, qualify_path
from footfall.sources.manifests import latest_manifest

_WRITE_FOLDER_PATTERN = re.compile(r"(.*)/write=w[0-9a-f]{32}(?:/[^/]+)?")


def table_paths(spark: SparkSession, data_dir: str, table: Table) -> list[str]:
    """Return the paths of ``table`` in ``data_dir``. The default is ``NAME.parquet``, a file or a directory.

    ``data_dir`` may also be a store written by another job, in which case its committed tables take precedence.
    """
    committed_paths = latest_manifest(spark, data_dir).folders.get(table.name)
    return (
        [qualify_path(spark, f"{data_dir}/{table.name}.parquet")]
        if committed_paths is None
        else committed_paths
    )


def has_table(spark: SparkSession, data_dir: str, table: Table) -> bool:
    """Return whether ``table`` exists in ``data_dir``."""
    return all(exists(spark, path) for path in table_paths(spark, data_dir, table)[:1])


def group_paths_by_root(paths: Sequence[str]) -> dict[str | None, list[str]]:
    """Group store write directories by their table's root directory. Other paths are grouped under ``None``."""
    paths_by_root = defaultdict(list)
    for path in paths:
        match = _WRITE_FOLDER_PATTERN.fullmatch(path)
        paths_by_root[match and match[1]].append(path)
    return paths_by_root


def scan_paths(spark: SparkSession, table: Table, paths: Sequence[str]) -> DataFrame:
    """Read ``table`` from the given files or directories, including partition columns encoded in the paths."""
    dfs = []
    for root, group_paths in group_paths_by_root(paths).items():
        reader = spark.read.option("basePath", root) if root else spark.read
        dfs.append(
            reader.schema(table.ddl).parquet(*group_paths).select(*table.columns)
        )
    return reduce(DataFrame.union, dfs) if dfs else literal_rows(spark, table)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read one table from ``data_dir``."""
    return scan_paths(spark, table, table_paths(spark, data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read several tables from ``data_dir``."""
    return [read_table(spark, data_dir, table) for table in tables]


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns from ``df`` in schema order and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in table.columns.items()
        )
    )


def literal_rows(
    spark: SparkSession, table: Table, rows: Sequence[tuple] = ()
) -> DataFrame:
    """Build a small, possibly empty DataFrame from literals.

    The values are embedded in the query plan, so reading them does not start a Python worker.
    """
    values = rows or [(None,) * len(table.columns)]
    structs = [
        struct(
            *(
                lit(value).alias(name)
                for name, value in zip(table.columns, row, strict=True)
            )
        )
        for row in values
    ]
    return conform_to_schema(spark.tvf.inline(array(*structs)), table).limit(len(rows))
