"""Measure late-arriving views, which determine how long daily metrics keep changing.

Ids increase in arrival order, but arrival time is not recorded. It is estimated with a watermark: the running maximum
of the median event times of all preceding blocks of views. The watermark is monotonic, so an entire backlog counts as
late regardless of its size, and a single view with a bad timestamp cannot advance it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    lit,
    median,
)

from footfall.functions.times import to_epoch_seconds
from footfall.jobs import job
from footfall.operators.ordered import OrderedGroups
from footfall.operators.ranking import number_rows
from footfall.schemas import EVENTS
from footfall.sources.tables import read_table

DELAY_THRESHOLDS = {"over_a_minute": 60, "over_an_hour": 3600, "over_a_day": 86_400}
VIEWS_PER_BLOCK = 31


def with_delay(views: DataFrame, block_views: int = VIEWS_PER_BLOCK) -> DataFrame:
    """Add ``delay_seconds``: how far a view's event time lags the watermark. It is 0 in the first block."""
    arrivals = number_rows(views, ["id"], "arrival").withColumns(
        {
            "block": expr(f"(arrival - 1) div {block_views}"),
            "second": to_epoch_seconds(col("created_at")),
        }
    )
    medians = arrivals.groupBy((col("block") + 1).alias("block")).agg(
        floor(median("second")).alias("median")
    )
    # All blocks are in one group that grows with the table, so treat it as a hot key to split it across tasks.
    blocks = OrderedGroups.of(
        medians.withColumn("feed", lit(0)), "feed", ["block"], hot=[0]
    )
    watermarks = (
        blocks.with_running_max(clock=col("median")).rows().select("block", "clock")
    )
    delay = greatest(col("clock") - col("second"), lit(0))
    return arrivals.join(watermarks, "block", "left").select(
        *views.columns, delay.alias("delay_seconds")
    )


def count_late_views(views: DataFrame, block_views: int = VIEWS_PER_BLOCK) -> DataFrame:
    """Compute total views, views delayed beyond each of ``DELAY_THRESHOLDS`` and the maximum delay per view date."""
    delay = col("delay_seconds")
    return (
        with_delay(views.select("id", "created_at"), block_views)
        .groupBy(col("created_at").cast("date").alias("view_date"))
        .agg(
            count("*").alias("views"),
            *(
                count_if(delay > seconds).alias(name)
                for name, seconds in DELAY_THRESHOLDS.items()
            ),
            F.max(delay).alias("max_delay_seconds"),
        )
    )


@job
def late_arrivals(
    spark: SparkSession, data_dir: str, *, block_views: int = VIEWS_PER_BLOCK
) -> DataFrame:
    """Report how many of each day's views arrived late, and by how much.

    Future-dated views must make up less than half of each block of ``block_views``, or they advance the watermark
    for all subsequent views.
    """
    return count_late_views(read_table(spark, data_dir, EVENTS), block_views)
