"""Clustered file layout for the fact table, the equivalent of database indexes on country, time, page and user.

Partitioning by date and country enables partition pruning; ``filter_by_country`` and ``filter_by_period`` add the
partition filters. Within a partition, files cover disjoint time ranges and have Bloom filters on page and user.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, upper, url_encode, when

from footfall.functions.times import to_epoch_seconds
from footfall.schemas import EVENTS, LOAD_KEYS, Table

CLUSTERED_VIEWS = Table(
    EVENTS.name,
    {
        **LOAD_KEYS,
        **EVENTS.columns,
        "epoch_second": "bigint",
        "view_date": "date",
        "country_key": "string",
    },
    partition_by=("view_date", "country_key"),
    sort_by=("created_at", "page_id", "id"),
    lookup_by=("page_id", "user_id"),
)
# When this key is set in a store's metadata, every job writes fact rows in the clustered layout.
CLUSTERED_BY_KEY = f"{EVENTS.name}.clustered_by"


def country_key(country: Column) -> Column:
    """Encode the upper-cased country as an ASCII partition value. It is never empty, which would read back as null."""
    return when(country == "", "none").otherwise(url_encode(upper(country)))


def with_cluster_keys(views: DataFrame) -> DataFrame:
    """Add the clustering columns and any missing load keys so that fact rows match ``CLUSTERED_VIEWS``."""
    cluster_keys = {
        "view_date": col("created_at").cast("date"),
        "country_key": country_key(col("country")),
        "epoch_second": to_epoch_seconds(col("created_at")),
    }
    return views.withColumns(
        cluster_keys
        | {name: lit(None) for name in LOAD_KEYS if name not in views.columns}
    )
