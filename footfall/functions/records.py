"""Strict parsing of loosely typed JSON records.

``from_json`` alone cannot distinguish the number 5 from the string "5", converts long decimals via a double
and ignores anything after the first value. Each string and number token is therefore first rewritten as a
type-tagged string, ``"|text"`` or ``"12.5|"``. The record is then parsed as the first element of an array
whose second element is a sentinel used to detect trailing content.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

# JSON string and number tokens. Invalid escapes and numeric keys are left unmatched so that they still fail to parse.
_STRING_TOKEN = r'"((?:[^"\\]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+)"?'
_NUMBER_TOKEN = r"(-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)"
# Spark keeps parsing after an error inside a value and reports it only through the corrupt-record field.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def parse_record(payload: Column, keys: Sequence[str]) -> Column:
    """Parse the given top-level keys into a struct; null unless ``payload`` is exactly one valid JSON object.

    Duplicate keys resolve to the last value. Read the fields with ``string_value`` and ``number_text``.
    """
    tagged = regexp_replace(payload, f"{_STRING_TOKEN}|{_NUMBER_TOKEN}", '"$2|$1"')
    fields_ddl = ", ".join(f"`|{key}`: string" for key in keys)
    envelope = from_json(
        concat(lit('{"items": ['), tagged, lit(', {"end": true}]}')),
        f"items array<struct<{fields_ddl}, end: boolean>>, error string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_record(parsed: Column) -> Column:
        record, sentinel = (get(parsed["items"], index) for index in (0, 1))
        values = struct(*(record[f"|{key}"].alias(key) for key in keys))
        return when(
            parsed["error"].isNull() & record.isNotNull() & sentinel["end"], values
        )

    # Binding the envelope to a lambda variable makes Spark parse each payload only once.
    return transform(array(envelope), extract_record)[0]


def string_value(field: Column) -> Column:
    """Return the value of a record field if it was a JSON string, otherwise null."""
    return when(field.startswith("|"), substr(field, lit(2)))


def number_text(field: Column) -> Column:
    """Return the original text of a record field if it was a JSON number, otherwise null."""
    return when(
        field.endswith("|") & ~field.startswith("|"), substring_index(field, "|", 1)
    )
