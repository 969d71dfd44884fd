"""Profile the flat table before migration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, when

from footfall.functions.times import format_time, parse_time
from footfall.jobs import job
from footfall.operators.ranking import most_frequent
from footfall.schemas import FLAT_VIEWS, Table
from footfall.sources.tables import literal_rows, read_table

_VALUE_COUNTS = Table(
    "value_counts", {"column_name": "string", "value": "string", "count": "bigint"}
)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null, empty and exact distinct counts, maximum length and mode for each column, cast to string.

    A single scan counts every (column, value) pair, and all statistics are derived from those counts.
    """
    string_df = df.select(*(col(name).cast("string") for name in df.columns))
    value_counts = (
        string_df.unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a zero-count row per column so that an empty table still produces a profile.
    value_counts = value_counts.union(
        literal_rows(
            df.sparkSession, _VALUE_COUNTS, [(name, None, 0) for name in df.columns]
        )
    )
    value, count = col("value"), col("count")
    return value_counts.groupBy("column_name").agg(
        F.sum(count).alias("row_count"),
        F.sum(when(value.isNull(), count).otherwise(0)).alias("null_count"),
        F.sum(when(value == "", count).otherwise(0)).alias("empty_count"),
        F.count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
        most_frequent("value", "count").alias("top_value"),
        F.max(when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
    )


def with_view_time(flat_views: DataFrame) -> DataFrame:
    """Add the parsed ``view_time`` and its formatted ``standard_text``. Both are null if parsing fails."""
    parsed_views = flat_views.withColumn("view_time", parse_time(col("created_at")))
    return parsed_views.withColumn("standard_text", format_time(col("view_time")))


@job
def flat_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the flat table."""
    return profile_columns(read_table(spark, data_dir, FLAT_VIEWS))


@job
def parse_view_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the flat table's time strings to timestamps and normalized strings, or null if parsing fails."""
    parsed_views = with_view_time(read_table(spark, data_dir, FLAT_VIEWS))
    return parsed_views.select("id", "created_at", "view_time", "standard_text")
