"""Validation rules for the flat table and the star schema."""

from pyspark.sql.functions import col

from footfall.functions.urls import url_hash
from footfall.operators.constraints import (
    Rule,
    in_range,
    max_length,
    not_null,
    parseable_time,
)

# Value ranges of the SQL integer types that the two stores declare.
INT_RANGE = (-(2**31), 2**31 - 1)
UNSIGNED_INT_RANGE = (0, 2**32 - 1)
UNSIGNED_TINYINT_RANGE = (0, 255)

MAX_URL_LENGTH = 1024
COUNTRY_LENGTH = 2

FLAT_RULES = (
    in_range("user_id", INT_RANGE),
    max_length("url", MAX_URL_LENGTH),
    max_length("country", 3),
    max_length("device", 16),
    max_length("created_at", 32),
    in_range("duration_ms", INT_RANGE),
)

EVENT_RULES = (
    in_range("user_id", UNSIGNED_INT_RANGE),
    not_null("page_id"),
    in_range("page_id", UNSIGNED_INT_RANGE),
    not_null("country"),
    max_length("country", COUNTRY_LENGTH),
    in_range("device_id", UNSIGNED_TINYINT_RANGE),
    not_null("created_at"),
    in_range("duration_ms", UNSIGNED_INT_RANGE),
)

# Rows staged for the fact table still have string timestamps.
EVENT_LOAD_RULES = (*EVENT_RULES, parseable_time("created_at"))
# Loaders accept any page in the dimension, so they validate page_id with a foreign key lookup, not a range check.
EVENT_LOADER_RULES = tuple(
    rule for rule in EVENT_LOAD_RULES if rule.column != "page_id"
)

PAGE_RULES = (
    in_range("id", UNSIGNED_INT_RANGE),
    not_null("url_hash"),
    Rule(
        "url_hash",
        "hash_of_url",
        lambda stored_hash: stored_hash != url_hash(col("url_text")),
    ),
    not_null("url_text"),
    max_length("url_text", MAX_URL_LENGTH),
)

DEVICE_RULES = (
    in_range("id", UNSIGNED_TINYINT_RANGE),
    not_null("name"),
    max_length("name", 32),
)

PAGE_OFFER_RULES = (
    not_null("page_id"),
    not_null("url_text"),
    max_length("url_text", MAX_URL_LENGTH),
)
