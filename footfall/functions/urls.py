"""URL parsing and normalization. Unless noted otherwise, functions are case-sensitive and do not trim input."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    md5,
    regexp_extract,
    regexp_replace,
    rtrim,
    substring_index,
    try_url_decode,
    when,
)

from footfall.site import SEARCH_PREFIX

_INVALID_ESCAPE_PATTERN = r"%(?![0-9A-Fa-f]{2})"
_REPLACEMENT_CHARACTER = "�"


def url_hash(url: Column) -> Column:
    """Return the page dimension's unique key: the MD5 of the URL's UTF-8 bytes as 32 lowercase hex digits."""
    return md5(url)


def url_section(url: Column) -> Column:
    """Return the first path segment in lowercase; empty for ``/`` and null for a URL without a leading slash."""
    return when(url.startswith("/"), lower(regexp_extract(url, r"\A/([^/?#]*)", 1)))


def plain_url(url: Column) -> Column:
    """Lowercase the URL and strip its fragment, query string (except for searches) and trailing spaces and slashes."""
    normalized = substring_index(lower(url), "#", 1)
    normalized = when(normalized.startswith(SEARCH_PREFIX), normalized).otherwise(
        substring_index(normalized, "?", 1)
    )
    return rtrim(normalized, lit(" /"))


def extract_query_param(url: Column, name: str) -> Column:
    """Return the raw, URL-encoded value of the first query parameter called ``name``; empty if there is none.

    Avoids ``parse_url``, which rejects the entire URL if any part contains a space or a quote.
    """
    query = regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1)
    return regexp_extract(query, rf"(?:\A|&){re.escape(name)}=([^&]*)", 1)


def decode_form_value(encoded: Column) -> Column:
    """Decode ``+`` and ``%XX`` once; null if an escape is incomplete or the bytes are not valid UTF-8."""
    # The decoder replaces invalid bytes with U+FFFD, so mask any U+FFFD already in the input before checking for it.
    masked = regexp_replace(encoded, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHARACTER}", "_")
    is_valid = ~encoded.rlike(_INVALID_ESCAPE_PATTERN) & ~try_url_decode(
        masked
    ).contains(_REPLACEMENT_CHARACTER)
    return when(is_valid, try_url_decode(encoded))
