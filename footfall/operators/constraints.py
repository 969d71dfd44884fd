"""Column, unique key and foreign key constraints. Parquet enforces none of them, so jobs validate before writing."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    length,
    lit,
    struct,
    when,
)

from footfall.functions.times import parse_time
from footfall.operators.skew import join_dimension


@dataclass(frozen=True)
class Rule:
    """A constraint on one column. As in SQL, null violates no rule except ``not_null``."""

    column: str
    name: str
    is_broken_by: Callable[[Column], Column]

    def broken(self) -> Column:
        return coalesce(self.is_broken_by(col(self.column)), lit(False))


def not_null(column: str) -> Rule:
    """Require the column to be non-null."""
    return Rule(column, "not_null", lambda value: value.isNull())


def max_length(column: str, limit: int) -> Rule:
    """Require the string to have at most ``limit`` code points, including whitespace."""
    return Rule(column, "length", lambda value: length(value) > limit)


def in_range(column: str, bounds: tuple[int, int]) -> Rule:
    """Require the number to be within ``bounds``, inclusive."""
    return Rule(column, "range", lambda value: ~value.between(*bounds))


def parseable_time(column: str) -> Rule:
    """Require the string to parse as a valid timestamp."""
    return Rule(
        column, "time", lambda value: value.isNotNull() & parse_time(value).isNull()
    )


def violates_any(rules: Sequence[Rule]) -> Column:
    """Return a non-null boolean column that is true if the row violates at least one rule."""
    return reduce(or_, (rule.broken() for rule in rules), lit(False))


def find_violations(
    df: DataFrame, rules: Sequence[Rule], *keep_columns: str
) -> DataFrame:
    """Return one row per input row and violated rule, with ``keep_columns``, ``column_name`` and ``rule``."""
    violations = [
        when(
            rule.broken(),
            struct(lit(rule.column).alias("column_name"), lit(rule.name).alias("rule")),
        )
        for rule in rules
    ]
    exploded_df = df.filter(violates_any(rules)).select(
        *keep_columns, explode(array(*violations)).alias("found")
    )
    return exploded_df.filter(col("found").isNotNull()).select(*keep_columns, "found.*")


def reasons(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, or an empty string if none are."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that occur more than once, with their ``row_count``. Null keys are ignored."""
    counts_df = (
        df.filter(col(key).isNotNull()).groupBy(key).agg(count("*").alias("row_count"))
    )
    return counts_df.filter(col("row_count") > 1)


def find_orphans(df: DataFrame, key: str, parent_df: DataFrame) -> DataFrame:
    """Return the rows whose non-null foreign ``key`` has no matching ``id`` in ``parent_df``."""
    return join_dimension(
        df.filter(col(key).isNotNull()),
        parent_df.select(col("id").alias(key)),
        key,
        "left_anti",
    )
