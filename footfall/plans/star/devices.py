"""The device dimension."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, lower, when

from footfall.jobs import job
from footfall.operators.skew import join_dimension
from footfall.operators.unique_inserts import drop_key_conflicts
from footfall.schemas import DEVICES, FLAT_VIEWS
from footfall.sources.store import Store
from footfall.sources.tables import literal_rows, read_tables

# Seed rows for the device dimension, keyed by id.
STANDARD_DEVICES = {1: "desktop", 2: "mobile", 3: "tablet", 4: "other"}
FALLBACK_DEVICE = "other"


def with_device_id(flat_views: DataFrame, devices: DataFrame) -> DataFrame:
    """Add ``device_id`` and ``resolution`` by looking up the lowercased device name.

    ``resolution`` is ``matched``, ``unknown`` (mapped to the fallback device) or ``missing`` (the id stays null).
    """
    device_lookup = devices.selectExpr("name AS device_key", "id AS device_id")
    fallback_id = (
        devices.filter(col("name") == FALLBACK_DEVICE)
        .select("id")
        .orderBy("id")
        .limit(1)
        .scalar()
    )
    is_missing = col("device").isNull()
    is_matched = col("device_id").isNotNull()
    device_columns = {
        "device_id": when(~is_missing, coalesce("device_id", fallback_id)),
        "resolution": when(is_missing, "missing")
        .when(is_matched, "matched")
        .otherwise("unknown"),
    }
    keyed_views = flat_views.withColumn("device_key", lower("device"))
    return (
        join_dimension(keyed_views, device_lookup, "device_key")
        .withColumns(device_columns)
        .drop("device_key")
    )


def seed_devices(
    store: Store, devices: Mapping[int, str] = STANDARD_DEVICES
) -> DataFrame:
    """Insert the devices with no id or name conflict, and return the full lookup table with an ``is_new`` flag."""
    if len(set(devices.values())) < len(devices):
        raise ValueError("device names must differ")
    with store.update() as update:
        existing = update.read(DEVICES)
        candidates = literal_rows(store.spark, DEVICES, list(devices.items()))
        inserted = update.append(
            DEVICES, drop_key_conflicts(candidates, existing, ["id", "name"])
        )
    return existing.withColumn("is_new", lit(False)).union(
        inserted.withColumn("is_new", lit(True))
    )


@job
def encode_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each flat view's device name to a lookup id, and report how it was resolved."""
    encoded = with_device_id(*read_tables(spark, data_dir, FLAT_VIEWS, DEVICES))
    return encoded.select("id", "device", "device_id", "resolution")


@job
def seed_device_lookup(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Add the standard devices to the lookup table, skipping any whose id or name already exists."""
    return seed_devices(Store(spark, out_dir).start_from(data_dir, DEVICES))
