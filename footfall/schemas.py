"""Explicit schemas for the tables that jobs read. Schemas are never inferred from data."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    On write, ``partition_by`` sets the partition columns and ``sort_by`` the sort order of the files. Columns
    in ``lookup_by`` get Bloom filters, which let point lookups skip files that do not contain the value.
    """

    name: str
    columns: Mapping[str, str]
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    lookup_by: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def only(self, *names: str) -> "Table":
        """Return a projection of this table for reading only the given columns."""
        return Table(self.name, {name: self.columns[name] for name in names})


FLAT_FIELDS = {
    "user_id": "bigint",
    "url": "string",
    "country": "string",
    "device": "string",
    "created_at": "string",
    "duration_ms": "bigint",
}
EVENT_FIELDS = {
    "user_id": "bigint",
    "page_id": "bigint",
    "country": "string",
    "device_id": "bigint",
    "created_at": "timestamp_ntz",
    "duration_ms": "bigint",
}
LOAD_KEYS = {"row_id": "bigint", "load_id": "bigint"}

# The flat table stores each view's URL, device and timestamp as strings.
FLAT_VIEWS = Table("pv", {"id": "bigint", **FLAT_FIELDS})

# The star schema has a typed fact table with foreign keys to the page and device dimensions.
EVENTS = Table("pv_events", {"id": "bigint", **EVENT_FIELDS})
PAGES = Table(
    "site_pages",
    {
        "id": "bigint",
        "url_hash": "string",
        "url_text": "string",
        "created_at": "timestamp_ntz",
    },
)
DEVICES = Table("device_lookup", {"id": "bigint", "name": "string"})

# Both page view tables with lineage columns, which are null for rows that did not come from a load.
LOADED_FLAT_VIEWS = Table(FLAT_VIEWS.name, {**LOAD_KEYS, **FLAT_VIEWS.columns})
LOADED_EVENTS = Table(EVENTS.name, {**LOAD_KEYS, **EVENTS.columns})

# Flat views rejected by the star schema. They keep their IDs so that a repair can load them as facts later.
REJECTED_VIEWS = Table("rejected_views", {**FLAT_VIEWS.columns, "reasons": "string"})
COUNTRY_CODES = Table("country_codes", {"long_code": "string", "short_code": "string"})

# A second star schema, written without constraint enforcement. It shares the device dimension.
IMPORTED_EVENTS = Table("imported_events", EVENTS.columns)
IMPORTED_PAGES = Table("imported_pages", PAGES.columns)

# Views of accounts under audit, and manual reviews that label an account as a human or a crawler.
AUDIT_VIEWS = Table("audit_views", EVENTS.columns)
ACCOUNT_REVIEWS = Table(
    "account_reviews",
    {"user_id": "bigint", "verdict": "string", "reviewed_at": "timestamp_ntz"},
)

# Staging tables with pending changes for the two stores.
FLAT_LOADS = Table("pv_loads", {**LOAD_KEYS, **FLAT_FIELDS})
EVENT_LOADS = Table(
    "event_loads", {**LOAD_KEYS, **EVENT_FIELDS, "created_at": "string"}
)
FLAT_LINES = Table("pv_lines", {"file_name": "string", "line": "string"})
PAGE_OFFERS = Table(
    "page_offers", {"row_id": "bigint", "page_id": "bigint", "url_text": "string"}
)
PAGE_DELETES = Table("page_deletes", {"request_id": "bigint", "page_id": "bigint"})

# Orders arrive as rows from the shop and as JSON records from other channels.
ORDERS = Table(
    "shop_orders",
    {"id": "bigint", "user_name": "string", "amount": "string", "status": "string"},
)
ORDER_FEED = Table("order_feed", {"seq": "bigint", "payload": "string"})

INPUT_TABLES = {
    table.name: table
    for table in (
        *(FLAT_VIEWS, EVENTS, PAGES, DEVICES),
        *(FLAT_LOADS, EVENT_LOADS, FLAT_LINES, PAGE_OFFERS, PAGE_DELETES),
        *(ORDERS, ORDER_FEED),
        *(COUNTRY_CODES, IMPORTED_EVENTS, IMPORTED_PAGES, AUDIT_VIEWS, ACCOUNT_REVIEWS),
    )
}
