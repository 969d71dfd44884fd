"""Helpers for building small tables and comparing results."""

import math
from datetime import datetime, timedelta
from hashlib import md5
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import SparkRuntimeException

from footfall.jobs import get_reference_sql
from footfall.operators.skew import HOT_KEY_CONF_KEY
from footfall.schemas import Table

TaskFailure = SparkRuntimeException

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}
NOON = datetime(2025, 9, 15, 12)

# Exercise large-table code paths on small inputs by disabling broadcast joins and lowering the hot-key threshold.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    HOT_KEY_CONF_KEY: "3",
}


def arrow_table(table: Table, rows) -> pa.Table:
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(table.columns, row, strict=True)) for row in rows], schema
    )


def make_df(spark, table: Table, rows):
    return spark.createDataFrame(arrow_table(table, rows), table.ddl)


def columns(spark, rows, **types: str):
    """Create a DataFrame with the given column names and types."""
    return make_df(spark, Table("rows", types), rows)


def save(data_dir, table: Table, rows) -> str:
    """Write a table to ``data_dir`` as Parquet and return the directory path."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(table, rows), f"{data_dir}/{table.name}.parquet")
    return str(data_dir)


def populate_table(store, table: Table, rows) -> None:
    """Append rows to a table in the store and commit them."""
    with store.update() as transaction:
        transaction.append(table, make_df(store.spark, table, rows).coalesce(1))


def page(page_id: int, url: str) -> tuple:
    return page_id, md5(url.encode()).hexdigest(), url, None


def view(
    view_id, user_id, page_id, seconds=0, country="UA", device_id=1, duration_ms=100
) -> tuple:
    """Build a fact table row timestamped ``seconds`` after ``NOON``."""
    return (
        view_id,
        user_id,
        page_id,
        country,
        device_id,
        NOON + timedelta(seconds=seconds),
        duration_ms,
    )


def flat_view(
    view_id,
    user_id,
    url,
    time="2025-09-15 12:00:00",
    country="UA",
    device="phone",
    duration_ms=100,
):
    """Build a row for the denormalized page view table."""
    return view_id, user_id, url, country, device, time, duration_ms


def event_row(
    row_id, load_id, page_id=1, time="2025-09-15 12:00:00", user_id=7, country="UA"
) -> tuple:
    """Build a staging row to be loaded into the fact table."""
    return row_id, load_id, user_id, page_id, country, 1, time, 100


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values first, since floats may differ by rounding error."""

    def sort_key(row):
        return [
            (value is None, value)
            for value in sorted(row, key=lambda value: isinstance(value, float))
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted(df) -> list[tuple]:
    return sort_rows(df.collect())


def evaluate(spark, expression, values) -> list:
    """Apply ``expression`` to each string in ``values`` and return the results in input order."""
    texts_df = columns(
        spark, list(enumerate(values)), position="bigint", text="string"
    ).repartition(2)
    return [
        value
        for _, value in sorted(
            texts_df.select("position", expression(texts_df.text)).collect()
        )
    ]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert all(
                (
                    math.isclose(a, b, rel_tol=tolerance)
                    if isinstance(a, float) and isinstance(b, float)
                    else a == b
                )
                for a, b in zip(actual_row, expected_row, strict=True)
            ), f"{actual_row} != {expected_row}"


def database(data_dir):
    """Return a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
    return connection


def assert_matches_sql(result_df, job, data_dir) -> None:
    """Assert that the job's result has the same schema and rows as its reference SQL."""
    connection = database(data_dir)
    sql = get_reference_sql(job)
    expected_schema = [
        (name, dtype)
        for name, dtype, *_ in connection.sql(f"DESCRIBE {sql}").fetchall()
    ]
    assert [
        (name, DUCKDB_TYPES.get(dtype, dtype.upper()))
        for name, dtype in result_df.dtypes
    ] == expected_schema
    assert_same_rows(result_df.collect(), connection.sql(sql).fetchall())


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_input_files(df) -> set[Path]:
    return {Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()}


def inject_task_failure(df, condition: str):
    """Return ``df`` with a check that raises ``TaskFailure`` when a task processes a row matching ``condition``."""
    return df.repartition(2).filter(f"assert_true(NOT ({condition})) IS NULL")
