"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

A conditional random field tags text that resembles PII in any common format, line by line. Strict regexes with
checksum validation reliably detect the standard formats, and their matches are always kept.
"""

from bisect import bisect_left
from collections.abc import Callable, Sequence
from importlib.resources import files
from itertools import accumulate

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from footfall.llm.batches import with_text_columns
from footfall.llm.frames import bounded_sample
from footfall.llm.shape_tagger import ShapeTagger, Span

MAX_EXAMPLES = 2_000
MAX_EXAMPLE_CHARACTERS = 2_000
EXAMPLE_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

_RESULT_SCHEMA = "spans array<struct<kind: string, start: long, end: long, verified: boolean>>, redacted string"
_ANNOTATED_SPAN_PATTERN = regex.compile(r"\{(\w+):([^}]+)\}")


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_valid_ip(match: str) -> bool:
    return all(
        len(stripped := octet.lstrip("0")) <= 3 and int(stripped or 0) <= 255
        for octet in match.split(".")
    )


def _is_valid_card_number(match: str) -> bool:
    """Return whether the match has 14 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(match)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and checksum % 10 == 0


def _is_valid_phone_number(match: str) -> bool:
    return 10 <= len(_extract_digits(match)) <= 15


# Maps each PII kind to a regex and a validator for its matches. On failure, (*SKIP) resumes after the consumed
# run: no match can start inside it, and retrying at every position would take quadratic time.
PATTERNS: dict[str, tuple[regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        regex.compile(
            r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), _is_valid_ip),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])++"), _is_valid_card_number),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_valid_phone_number),
}


def load_bundled_examples(spark: SparkSession) -> DataFrame:
    """Load the bundled labelled examples: synthetic sentences containing PII and hard negatives."""
    lines = (
        files(__package__)
        .joinpath("personal_data_examples.txt")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    return spark.createDataFrame(
        [parse_example(line) for line in lines if line and line[0] != "#"],
        EXAMPLE_SCHEMA,
    )


def parse_example(marked: str) -> tuple[str, list[Span]]:
    """Parse a line with ``{kind:text}`` annotations into plain text and spans."""
    text, *parts = _ANNOTATED_SPAN_PATTERN.split(marked)
    spans = []
    for kind, value, trailing_text in zip(
        parts[::3], parts[1::3], parts[2::3], strict=True
    ):
        spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + trailing_text
    return text, spans


def train_tagger(
    examples: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_characters: int = MAX_EXAMPLE_CHARACTERS,
) -> ShapeTagger:
    """Train a tagger on labelled examples matching ``EXAMPLE_SCHEMA``. Spans may be of any kind.

    Samples up to ``max_examples`` rows from those whose text has at most ``max_characters`` characters. Null
    ``spans`` are treated as empty, and spans with a null field are ignored. A tagger trained without any spans
    predicts none.
    """
    eligible_df = examples.select("text", "spans").filter(
        length("text") <= max_characters
    )
    rows = bounded_sample(eligible_df, "text", max_examples).collect()
    spans_per_row = [
        [Span(span.kind, span.start, span.end) for span in row.spans or [] if span]
        for row in rows
    ]
    return ShapeTagger(
        [row.text for row in rows],
        [[span for span in spans if None not in span] for spans in spans_per_row],
    )


def find_personal_data(docs: DataFrame, tagger: ShapeTagger) -> DataFrame:
    """Add the PII ``spans`` found in each full ``text``, and a ``redacted`` copy with placeholders like ``[EMAIL]``.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and is ``verified`` if it matched
    one of the ``PATTERNS``. Tagger spans are included only if they do not overlap a verified span. Spans are sorted
    by start, with ties broken by pattern order, and overlapping spans share one placeholder.

    A null or empty text has no spans and is left unchanged. Runtime is linear in text length. Rows, including
    duplicates, are processed independently. Other columns are preserved unless an output column has the same name.
    """

    def detect_and_redact(texts: list[str]) -> tuple[list, list]:
        spans_per_text = [
            _merge_spans(match_patterns(text), tagged)
            for text, tagged in zip(texts, tagger.tag(texts), strict=True)
        ]
        return spans_per_text, [
            _redact(text, spans) if spans else None
            for text, spans in zip(texts, spans_per_text, strict=True)
        ]

    # The Python worker returns only modified texts, so fall back to the original for the rest.
    return with_text_columns(docs, detect_and_redact, _RESULT_SCHEMA).withColumn(
        "redacted", coalesce("redacted", "text")
    )


def match_patterns(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each pattern that pass validation, sorted by start."""
    has_at_sign = "@" in text
    has_digit = any(digit in text for digit in "0123456789")
    spans = [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        if (has_at_sign if kind == "email" else has_digit)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span.start)


def _merge_spans(
    verified: list[Span], tagged: list[Span]
) -> list[tuple[str, int, int, bool]]:
    starts = [span.start for span in verified]
    max_ends = list(accumulate((span.end for span in verified), max, initial=0))
    non_overlapping = [
        span for span in tagged if max_ends[bisect_left(starts, span.end)] <= span.start
    ]
    return sorted(
        [(*span, True) for span in verified]
        + [(*span, False) for span in non_overlapping],
        key=lambda span: span[1],
    )


def _redact(text: str, spans: Sequence[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
