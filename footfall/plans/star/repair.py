"""Repair and reprocess rejected views whose values can be unambiguously normalized to fit the star schema.

Missing values are never imputed: a view without a URL, a country or a time of day stays in quarantine.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, regexp_replace, trim, upper, when

from footfall.jobs import job
from footfall.operators.skew import join_dimension
from footfall.plans.star.migration import validate_views, migrate_views, rejected_views
from footfall.schemas import (
    COUNTRY_CODES,
    DEVICES,
    FLAT_VIEWS,
    PAGES,
    REJECTED_VIEWS,
    Table,
)
from footfall.sources.store import Store
from footfall.sources.tables import has_table, read_table

REPAIRED_VIEWS = Table("repaired_views", {**FLAT_VIEWS.columns, "repairs": "string"})

# Regex replacements for alternative timestamp formats: ISO 8601 in UTC (fractional seconds truncated) and day-first.
TIME_REWRITES = {
    r"\A(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d:\d\d)(?:\.\d+)?Z?\z": "$1 $2",
    r"\A(\d\d)\.(\d\d)\.(\d{4}) (\d\d:\d\d)\z": "$3-$2-$1 $4:00",
}


def iso_country_codes(spark: SparkSession) -> DataFrame:
    """Build an ISO 3166 alpha-3 to alpha-2 lookup table from the JVM's locale data."""
    locale = spark._jvm.java.util.Locale
    codes = [
        (locale("", code).getISO3Country(), code) for code in locale.getISOCountries()
    ]
    return spark.createDataFrame(codes, COUNTRY_CODES.ddl)


def repair_views(flat_views: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Normalize country codes and timestamps, and replace negative user ids and durations with null."""
    views_with_codes = join_dimension(
        flat_views.withColumn("long_code", upper(trim("country"))),
        country_codes,
        "long_code",
    )
    normalized_time = trim("created_at")
    for pattern, replacement in TIME_REWRITES.items():
        normalized_time = regexp_replace(normalized_time, pattern, replacement)
    non_negative_columns = {
        name: when(col(name) >= 0, col(name)) for name in ("user_id", "duration_ms")
    }
    repaired = views_with_codes.withColumns(
        {
            "country": coalesce("short_code", "long_code"),
            "created_at": normalized_time,
            **non_negative_columns,
        }
    )
    return repaired.select(*flat_views.columns)


def reprocess_quarantined_views(store: Store, country_codes: DataFrame) -> DataFrame:
    """Move repairable views from quarantine into the star schema in one commit, and return them."""
    with store.update() as update:
        quarantined = update.read(REJECTED_VIEWS)
        revalidated = validate_views(
            repair_views(
                quarantined.withColumnRenamed("reasons", "repairs"), country_codes
            )
        )
        repaired = update.append(
            REPAIRED_VIEWS, revalidated.filter(col("reasons") == "")
        )
        update.replace(REJECTED_VIEWS, quarantined.join(repaired, "id", "left_anti"))
        migrate_views(update, repaired)
    return repaired


@job
def repair_rejected_views(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Migrate the rejected views that only need normalization, and return the repaired rows.

    ``out_dir`` is the store of an earlier migration. If it has no quarantine table, one is built from the flat table.
    Countries are normalized using the ``country_codes`` table in ``data_dir``, falling back to ISO 3166 if absent.
    """
    store = Store(spark, out_dir).start_from(data_dir, PAGES, DEVICES)
    with store.update() as update:
        if not update.has(REJECTED_VIEWS):
            update.append(
                REJECTED_VIEWS, rejected_views(read_table(spark, data_dir, FLAT_VIEWS))
            )
    has_codes = has_table(spark, data_dir, COUNTRY_CODES)
    return reprocess_quarantined_views(
        store,
        (
            read_table(spark, data_dir, COUNTRY_CODES)
            if has_codes
            else iso_country_codes(spark)
        ),
    )
