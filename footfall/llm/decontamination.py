"""Detect benchmark contamination in training text using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each sliding window of words is fingerprinted by its minimum k-gram hash. Identical windows have the same
fingerprint, so joining on fingerprints finds every shared window without shuffling most of the hashes.
Each hit is then expanded to the windows with that fingerprint, which are compared word for word to rule out
hash collisions. The implementation uses only built-in Spark functions.
"""

from collections.abc import Callable
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    octet_length,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from footfall.llm.frames import select_texts_with_id, prepare_join_side, stored

WINDOW_WORDS = 10
KGRAM_WORDS = 5

# A word is a run of ASCII letters, digits and non-ASCII characters.
_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
# Java regexes use a lookup table for explicitly listed characters, but test ranges one by one.
_WORD_PATTERN = rf"[{ascii_letters}{digits}\x80-\x{{10FFFF}}]+"
_HIT_BYTES = 48


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    kgram_size: int = KGRAM_WORDS,
) -> DataFrame:
    """Find runs of ``window_size`` words that documents share with benchmark items.

    ``docs`` has ``doc_id`` and ``text``; ``benchmark`` has ``item_id`` and ``text``. Matching ignores ASCII case, and
    an item shorter than ``window_size`` is a single window. Returns one row per document with ``n_words``, ``n_hit``
    (words inside a matched window), the matched ``spans`` (zero-based word positions, end exclusive), the sorted
    ``item_ids`` as strings, and a ``contaminated`` flag.

    Null or empty texts have no words, and an empty benchmark matches nothing. Rows with a null ``doc_id`` are dropped.
    Rows with the same ``doc_id`` yield one result with their maximum word count and the union of their matches. Items
    with a null ID match but are not listed, and duplicate items are listed once. Other columns are ignored. Cost is
    linear in text length, and the benchmark is broadcast only if its measured size is small enough.
    """
    if not 1 <= kgram_size <= window_size:
        raise ValueError("gram must be at least 1 and at most window")
    docs = select_texts_with_id(docs)
    windows = stored(_build_benchmark_windows(benchmark, window_size, kgram_size))
    prefix_lengths = sorted(
        row.reach for row in windows.select("reach").distinct().collect()
    ) or [window_size]

    def winnow(words: Column) -> Column:
        return concat(
            *(
                _fingerprint_runs(_window_min_hashes(words, prefix_length, kgram_size))
                for prefix_length in prefix_lengths
            )
        )

    fingerprints = docs.select("doc_id", inline(_let(_words(col("text")), winnow)))
    hits = fingerprints.join(
        prepare_join_side(windows.select("fingerprint", "length").distinct()),
        "fingerprint",
    )
    hits = hits.groupBy("doc_id").agg(
        collect_set(struct("first", "last", "length")).alias("hits")
    )

    docs_with_hits = docs.join(
        prepare_join_side(hits, size("hits").cast("long") * _HIT_BYTES),
        "doc_id",
        "left",
    ).select(
        "doc_id",
        regexp_count("text", lit(_WORD_PATTERN)).cast("long").alias("n_words"),
        "text",
        "hits",
    )
    candidates = when(
        col("hits").isNotNull(), _let(_words(col("text")), _candidate_windows)
    )
    passages = prepare_join_side(
        windows.select("passage", "item_id").distinct(), octet_length("passage")
    )
    checked_candidates = docs_with_hits.select(
        "doc_id", "n_words", inline_outer(candidates)
    ).join(passages.withColumn("is_shared", lit(True)), "passage", "left")
    return _summarize_matches(checked_candidates)


def drop_contaminated(docs: DataFrame, contamination: DataFrame) -> DataFrame:
    """Remove the documents flagged by ``find_contamination``. Rows with a null ``doc_id`` are kept."""
    return docs.join(
        prepare_join_side(contamination.filter("contaminated").select("doc_id")),
        "doc_id",
        "left_anti",
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def _words(text: Column) -> Column:
    normalized = translate(
        text, ascii_uppercase + _SEPARATORS, ascii_lowercase + " " * len(_SEPARATORS)
    )
    return array_remove(split(normalized, " "), "")


def _window_starts(values: Column, length: Column | int) -> Column:
    """Return the zero-based start position of every window of ``length`` consecutive elements."""
    last_start = size(values) - length
    return when(last_start >= 0, sequence(lit(0), last_start)).otherwise(
        array().cast("array<int>")
    )


def _window_min_hashes(words: Column, window_size: int, kgram_size: int) -> Column:
    """Return the minimum k-gram hash in each window of ``window_size`` consecutive words."""
    k = min(kgram_size, window_size)
    kgrams_per_window = window_size - k + 1

    def hash_kgram(start: Column) -> Column:
        return xxhash64(
            concat(
                words[start], *(words[start + offset] for offset in range(1, k))
            ).cast("binary")
        )

    def sliding_min(values: Column) -> Column:
        return transform(
            _window_starts(values, kgrams_per_window),
            lambda start: array_min(F.slice(values, start + 1, kgrams_per_window)),
        )

    hashes = transform(_window_starts(words, k), hash_kgram)
    return hashes if kgrams_per_window == 1 else _let(hashes, sliding_min)


def _fingerprint_runs(min_hashes: Column) -> Column:
    """Run-length encode the hashes as structs of ``fingerprint`` and its ``first`` and ``last`` window positions."""

    def build_runs(hashes: Column, run_starts: Column) -> Column:
        return transform(
            run_starts,
            lambda start, index: struct(
                hashes[start].alias("fingerprint"),
                start.alias("first"),
                (coalesce(get(run_starts, index + 1), size(hashes)) - 1).alias("last"),
            ),
        )

    def find_run_starts(hashes: Column) -> Column:
        return F.filter(
            _window_starts(hashes, 1),
            lambda pos: ~hashes[pos].eqNullSafe(get(hashes, pos - 1)),
        )

    return _let(
        min_hashes,
        lambda hashes: _let(
            find_run_starts(hashes), lambda run_starts: build_runs(hashes, run_starts)
        ),
    )


def _extract_passage(words: Column, start: Column, length: Column) -> Column:
    return concat_ws(" ", F.slice(words, start + 1, length))


def _build_benchmark_windows(
    benchmark: DataFrame, window_size: int, kgram_size: int
) -> DataFrame:
    """Return each window as a ``passage`` of ``length`` words, with the ``fingerprint`` of its first ``reach`` words.

    Documents are winnowed once per distinct prefix length (``reach``). To limit the number of passes, short items
    are rounded down to one of a few prefix lengths, obtained by repeatedly halving ``window_size``.
    """

    def extract_passages(words: Column) -> Column:
        length = greatest(least(size(words), lit(window_size)), lit(1))
        return transform(
            _window_starts(words, length),
            lambda start: _extract_passage(words, start, length),
        )

    passage = explode(_let(_words(col("text").cast("string")), extract_passages)).alias(
        "passage"
    )
    items = benchmark.select(col("item_id").cast("string"), passage)
    words = split("passage", " ")
    prefix_lengths = [window_size >> shift for shift in range(window_size.bit_length())]
    return items.withColumns(
        {
            "length": size(words),
            "reach": coalesce(
                *(
                    when(size(words) >= prefix_length, prefix_length)
                    for prefix_length in prefix_lengths
                )
            ),
            "fingerprint": _let(
                words,
                lambda tokens: coalesce(
                    *(
                        get(_window_min_hashes(tokens, prefix_length, kgram_size), 0)
                        for prefix_length in prefix_lengths
                    )
                ),
            ),
        }
    )


def _candidate_windows(words: Column) -> Column:
    """Expand a document's fingerprint ``hits`` into candidate windows with ``start``, ``end`` and ``passage``."""

    def expand_hit(hit: Column) -> Column:
        starts = F.filter(
            sequence(hit["first"], hit["last"]),
            lambda start: start + hit["length"] <= size(words),
        )
        return transform(
            starts,
            lambda start: struct(
                start.alias("start"),
                (start + hit["length"]).alias("end"),
                _extract_passage(words, start, hit["length"]).alias("passage"),
            ),
        )

    return flatten(transform("hits", expand_hit))


def _summarize_matches(checked_candidates: DataFrame) -> DataFrame:
    is_shared = col("is_shared")
    doc_matches = checked_candidates.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        collect_set(when(is_shared, struct("start", "end"))).alias("windows"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    matched_positions = flatten(
        transform(
            "windows", lambda window: sequence(window["start"], window["end"] - 1)
        )
    )
    spans = _let(sort_array(array_distinct(matched_positions)), _positions_to_spans)
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return doc_matches.withColumn("spans", spans).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        "spans",
        "item_ids",
        (size("windows") > 0).alias("contaminated"),
    )


def _positions_to_spans(positions: Column) -> Column:
    first_positions = F.filter(
        positions, lambda pos, index: ~get(positions, index - 1).eqNullSafe(pos - 1)
    )
    last_positions = F.filter(
        positions, lambda pos, index: ~get(positions, index + 1).eqNullSafe(pos + 1)
    )
    return zip_with(
        first_positions,
        last_positions,
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )
