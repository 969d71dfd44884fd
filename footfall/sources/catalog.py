"""Register a store's tables in the Spark catalog under qualified names for SQL users.

Each table is exposed as a typed view over only its committed directories. A table over the store's root would
also expose superseded and uncommitted writes, and would let an ``INSERT`` bypass the constraints.
"""

import re
from collections.abc import Sequence

from pyspark.sql import SparkSession

from footfall.schemas import Table
from footfall.sources.tables import group_paths_by_root


def publish_view(
    spark: SparkSession,
    database: str,
    table: Table,
    data_paths: Sequence[str],
    store_path: str,
) -> None:
    """Create or replace the view ``database.table`` over ``data_paths``, creating the database if needed.

    An external table with that name is dropped. A managed one raises ``ValueError``, as dropping it deletes its data.
    """
    name = f"{database}.{table.name}"
    sql_args = {"name": database, "path": f"{store_path}/catalog"}
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path", sql_args
    )
    table_type = (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else "VIEW"
    )
    if table_type == "MANAGED":
        raise ValueError(
            f"{name} is a managed table; drop it yourself or choose another database"
        )
    if table_type != "VIEW":
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
    target = f"{_quote_identifier(database)}.{table.name}"
    comment = re.sub(r"['\\]", r"\\\g<0>", store_path)
    spark.sql(
        f"CREATE OR REPLACE VIEW {target} COMMENT '{comment}' AS {_build_select_sql(table, data_paths)}"
    )


def has_name_conflict(
    spark: SparkSession, database: str, table: Table, store_path: str
) -> bool:
    """Return whether ``database.table`` exists in the catalog but does not belong to this store."""
    name = f"{database}.{table.name}"
    return (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).description != store_path
    )


def _build_select_sql(table: Table, data_paths: Sequence[str]) -> str:
    casts = (
        f"CAST({name if data_paths else 'NULL'} AS {dtype}) AS {name}"
        for name, dtype in table.columns.items()
    )
    projection, paths = ", ".join(casts), []
    for root, subdirs in group_paths_by_root(data_paths).items():
        paths += (
            subdirs
            if root is None
            else [
                f"{root}/{{{','.join(_folder_glob(path, root) for path in subdirs)}}}"
            ]
        )
    selects = [
        f"SELECT {projection} FROM parquet.{_quote_identifier(path)}" for path in paths
    ]
    return " UNION ALL ".join(selects) or f"SELECT {projection} LIMIT 0"


def _folder_glob(path: str, root: str) -> str:
    """Return a glob, relative to the table root, for a write directory or one date's country partitions in it."""
    relative_path = path.removeprefix(f"{root}/")
    return f"{relative_path}/*" if "/" in relative_path else relative_path


def _quote_identifier(identifier: str) -> str:
    return f"`{identifier.replace('`', '``')}`"
