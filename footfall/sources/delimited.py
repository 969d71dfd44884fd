r"""Read and write TSV in the format used by SQL bulk loaders: no header, no quoting, and ``\N`` for null.

Spark's CSV source is not used, because it drops empty lines and reads an empty field as null.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    nullif,
    replace,
    size,
    split,
    when,
)

from footfall.operators.costly import with_column_computed_once
from footfall.operators.ranking import position_in_partition
from footfall.schemas import Table

NULL_FIELD = r"\N"
# Escape sequences for backslashes and for field and line delimiters.
BACKSLASH, ESCAPED_BACKSLASH = "\\", r"\\"
ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}
_OCTAL_BACKSLASH = r"\134"
_BYTE_ORDER_MARK = "\ufeff"
_INTEGER_PATTERN = r"\A-?\d+\z"


def write_lines(df: DataFrame, line: Column, path: str) -> None:
    """Write one ``line`` per row to text files under ``path``, which must not already exist."""
    # Readers strip a byte order mark (BOM) at the start of a file, so double it if it is part of the first line's data.
    lines = df.select(
        line.alias("line"), (position_in_partition() == 0).alias("is_first")
    )
    extra_bom = when(
        col("is_first") & col("line").startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    )
    lines.select(coalesce(concat(extra_bom, "line"), "line")).write.text(path)


def write_delimited(df: DataFrame, path: str) -> None:
    """Write ``df`` as escaped TSV files under ``path``, which must not already exist."""
    string_cols = (
        _escape(col(name)) if dtype == "string" else col(name).cast("string")
        for name, dtype in df.dtypes
    )
    fields = (coalesce(column, lit(NULL_FIELD)) for column in string_cols)
    write_lines(df, concat_ws("\t", *fields), path)


def read_delimited(
    spark: SparkSession, path: str, table: Table, *, escaped: bool
) -> DataFrame:
    """Parse TSV files into the ``string`` and ``bigint`` columns of ``table``, keeping malformed lines.

    Each row also includes the raw ``line``, its ``file_name`` and ``is_well_formed``, which is true when the
    field count matches the schema and all non-null integer fields parse.
    """
    lines = spark.read.text(path).selectExpr("value AS line", "_metadata.file_name")
    fields = col("fields")
    values = []
    checks = [size(fields) == len(table.columns)]
    for position, (name, dtype) in enumerate(table.columns.items()):
        raw_value = nullif(get(fields, position), lit(NULL_FIELD))
        if dtype == "string":
            value = _unescape(raw_value) if escaped else raw_value
        else:
            value = when(raw_value.rlike(_INTEGER_PATTERN), raw_value.try_cast(dtype))
            checks.append(raw_value.isNull() | value.isNotNull())
        values.append(value.alias(name))
    split_lines = with_column_computed_once(lines, "fields", split("line", "\t"))
    return split_lines.select(
        *values, "line", "file_name", reduce(and_, checks).alias("is_well_formed")
    )


def _escape(text: Column) -> Column:
    return _apply_replacements(text, [(BACKSLASH, ESCAPED_BACKSLASH), *ESCAPES.items()])


def _unescape(text: Column) -> Column:
    # Swap escaped backslashes for a placeholder first, so the second backslash cannot start another escape sequence.
    unescapes = [(sequence, char) for char, sequence in ESCAPES.items()]
    decoded = _apply_replacements(
        text,
        [
            (ESCAPED_BACKSLASH, _OCTAL_BACKSLASH),
            *unescapes,
            (_OCTAL_BACKSLASH, BACKSLASH),
        ],
    )
    return when(text.contains(BACKSLASH), decoded).otherwise(text)


def _apply_replacements(text: Column, replacements: list[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text
