"""Group near-duplicate documents using an exact Jaccard similarity self-join over word shingles.

Spark prunes the search space in five steps, none of which can drop a matching pair:

1. Filter out documents that share too few of their lowest shingle hashes with other documents.
2. Deduplicate identical shingle sets, so exact duplicates add no further cost.
3. Reduce each set to a prefix of its rarest shingles. Similar sets share a prefix shingle, and boilerplate drops out.
4. Collapse equivalent sets: same-sized sets that differ only in unique shingles, such as pages from one template.
5. Partition the sets into blocks of bounded size. Two blocks are compared in a task only if their prefixes overlap.

Each task joins its sets using ``set_relations`` and returns a spanning forest and link counts instead of all pairs.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    first,
    floor,
    greatest,
    least,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from footfall.llm.batches import (
    distinct,
    flatten_list_column,
    hash_ngrams,
    hash_words,
    split_words,
    with_text_columns,
)
from footfall.llm.frames import select_texts_with_id, prepare_join_side, stored
from footfall.llm.set_relations import find_similar_sets
from footfall.operators.graphs import connected_components
from footfall.operators.skew import join_dimension

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BLOCK_SHINGLES = 2**20

# The prefilter extends a set's minimum prefix by one shingle for every this many shingles in the set.
_SHINGLES_PER_WITNESS = 8
# Each set counts as at least this many shingles, which bounds the number of sets per block as well as shingles.
_MIN_LOAD = 512


def find_near_duplicates(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    threshold_pct: int = SIMILARITY_PERCENT,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Link documents (``doc_id``, ``text``) whose shingle sets have a Jaccard similarity of at least ``threshold_pct``.

    Returns one row per document with ``n_shingles``, ``n_links`` (the number of other documents it matches) and
    ``component_id`` (the lowest ID in its connected component). Text is split on ASCII whitespace with A-Z lowercased,
    and shingles are compared by 64-bit hash. ``block_shingles`` controls task size and does not affect the result.

    A text shorter than ``shingle_size`` words is a single shingle. A null or blank text has no shingles and matches
    nothing. Texts are never truncated. Rows with a null ``doc_id`` are dropped, and for duplicate IDs the row with
    the most shingles is used. Other columns are ignored, and empty input returns no rows.
    """
    if shingle_size < 1 or not 0 < threshold_pct <= 100:
        raise ValueError(
            "shingle_words must be at least 1, and percent above 0 and at most 100"
        )
    docs = select_texts_with_id(docs)
    prefiltered = stored(_prefilter_documents(docs, shingle_size, threshold_pct))
    candidates = docs.join(
        prepare_join_side(prefiltered.filter(~col("is_alone")).select("doc_id")),
        "doc_id",
        "left_semi",
    )
    doc_digests, sets = _collapse_exact_duplicates(candidates, shingle_size)
    prefixes = _build_shared_prefixes(sets, threshold_pct)
    representatives = _collapse_equivalent_sets(prefixes)

    block_assignments = _visits(
        representatives.select(
            "set_id", "n_shingles", explode("prefix").alias("shingle")
        ),
        block_shingles,
    )
    tiles = block_assignments.join(
        representatives.select("set_id", "documents"), "set_id"
    ).join(sets.select("set_id", "shingles"), "set_id")
    tile_links = tiles.groupBy("first_block", "second_block").applyInArrow(
        lambda blocks, tile: _join_tile(tile, blocks[0] == blocks[1], threshold_pct),
        "set_id long, root long, n_links long",
    )

    link_summary = prefixes.select("set_id", "likeness").join(
        _summarize_links(representatives, stored(tile_links)), "likeness"
    )
    link_summary = stored(
        sets.select("digest", "set_id", "copies").join(
            link_summary.drop("likeness"), "set_id", "left"
        )
    )
    candidate_groups = join_dimension(doc_digests, link_summary, "digest").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, set_id, doc_id) AS component_id",
        "zeroifnull(outer_links) + coalesce(inner_links, copies - 1, 0) AS n_links",
    )
    return candidate_groups.union(
        prefiltered.filter("is_alone").selectExpr(
            "doc_id", "n_shingles", "doc_id", "0L"
        )
    )


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the lowest ``doc_id`` in each group from ``find_near_duplicates``. Rows with a null ID are also kept."""
    duplicate_ids = groups.filter("doc_id <> component_id").select("doc_id")
    return docs.join(prepare_join_side(duplicate_ids), "doc_id", "left_anti")


def _compute_shingle_set(text: str, shingle_size: int) -> np.ndarray:
    word_hashes = hash_words(split_words(text))
    return distinct(
        hash_ngrams(word_hashes, min(shingle_size, max(len(word_hashes), 1))).view(
            np.int64
        )
    )


def _min_overlap(threshold_pct: int) -> Column:
    return expr(f"(n_shingles * {threshold_pct} + 99) div 100")


def _prefilter_documents(
    docs: DataFrame, shingle_size: int, threshold_pct: int
) -> DataFrame:
    """Flag each ``doc_id`` that provably has no near duplicate as ``is_alone``, and return its ``n_shingles`` if so.

    In hash order, only unshared shingles can precede the first w shingles that two similar sets share. Each set
    therefore emits a prefix of its maximum unshared count plus w, and needs w of those to occur in other prefixes.
    """

    def compute_prefixes(texts: list[str]) -> tuple[list, list]:
        sets = [_compute_shingle_set(text, shingle_size) for text in texts]
        prefixes = [
            shingles[
                : len(shingles) * (100 - threshold_pct) // 100
                + len(shingles) // _SHINGLES_PER_WITNESS
                + 1
            ]
            for shingles in sets
        ]
        return [len(shingles) for shingles in sets], prefixes

    doc_prefixes = with_text_columns(
        docs, compute_prefixes, "n_shingles long, shown array<long>"
    )
    # A matching set can be as small as the minimum overlap, in which case fewer prefix matches are guaranteed.
    required_matches = floor(_min_overlap(threshold_pct) / _SHINGLES_PER_WITNESS) + 1
    postings = doc_prefixes.select(
        "doc_id",
        "n_shingles",
        (size("shown") - required_matches).alias("spare"),
        explode("shown").alias("shingle"),
    )
    doc_columns = ["doc_id", "n_shingles", "spare"]
    shingle_counts = postings.groupBy("shingle").agg(
        count("*").alias("n"), *(F.min(name).alias(name) for name in doc_columns)
    )
    singletons = (
        shingle_counts.filter("n = 1")
        .groupBy(*doc_columns)
        .count()
        .filter("count > spare")
    )
    id_counts = docs.groupBy("doc_id").agg(count("*").alias("rows"))
    doc_stats = id_counts.join(
        singletons.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles")),
        "doc_id",
        "left",
    )
    return doc_stats.selectExpr(
        "doc_id", "n_shingles", "rows = 1 AND n_shingles IS NOT NULL AS is_alone"
    )


def _collapse_exact_duplicates(
    docs: DataFrame, shingle_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's shingle set ``digest``, and the distinct non-empty sets keyed by lowest ``doc_id``."""

    def compute_shingle_columns(texts: list[str]) -> tuple[list, list, list]:
        sets = [_compute_shingle_set(text, shingle_size) for text in texts]
        return (
            [len(shingles) for shingles in sets],
            [xxhash.xxh3_128_hexdigest(shingles) for shingles in sets],
            sets,
        )

    shingled = with_text_columns(
        docs,
        compute_shingle_columns,
        "n_shingles long, digest string, shingles array<long>",
    )
    shingled = stored(shingled.drop("text"))
    largest_per_doc = shingled.groupBy("doc_id").agg(
        F.max(struct("n_shingles", "digest")).alias("largest")
    )
    doc_digests = largest_per_doc.select("doc_id", "largest.*")
    digest_groups = doc_digests.filter("n_shingles > 0").groupBy("digest")
    digest_groups = digest_groups.agg(
        F.min("doc_id").alias("set_id"), count("*").alias("copies")
    )
    return doc_digests, stored(
        shingled.drop("doc_id").dropDuplicates(["digest"]).join(digest_groups, "digest")
    )


def _build_shared_prefixes(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Build each set's ``prefix``, rarest first, excluding shingles unique to it. Drop sets with an empty prefix.

    ``likeness`` is the equivalence key: it is equal for sets with the same size and the same shared shingles.
    """
    postings = sets.select(
        "set_id", "n_shingles", "copies", explode("shingles").alias("shingle")
    )
    # Materialize so that both sides of the join are reshuffled and Spark can split a hot shingle's skewed partition.
    frequencies = stored(postings.groupBy("shingle").count().filter("count > 1"))
    by_set = postings.join(frequencies, "shingle").groupBy(
        "set_id", "n_shingles", "copies"
    )
    shared_shingles = by_set.agg(
        sort_array(collect_list(struct("count", "shingle")))["shingle"].alias("shared")
    )
    set_size = col("n_shingles")
    n_shared = size("shared")
    prefixes = shared_shingles.filter(
        n_shared >= _min_overlap(threshold_pct)
    ).withColumns(
        {
            "prefix": F.slice("shared", 1, n_shared - _min_overlap(threshold_pct) + 1),
            "likeness": concat_ws(":", set_size, xxhash64("shared"), F.hash("shared")),
            "twins_link": 100 * n_shared >= threshold_pct * (2 * set_size - n_shared),
        }
    )
    return stored(prefixes.drop("shared"))


def _collapse_equivalent_sets(prefixes: DataFrame) -> DataFrame:
    """Keep the lowest ``set_id`` per ``likeness`` and total the ``documents``, since these sets overlap others equally."""
    common_columns = (
        first(name).alias(name) for name in ("n_shingles", "prefix", "twins_link")
    )
    equivalence_classes = prefixes.groupBy("likeness")
    return stored(
        equivalence_classes.agg(
            F.min("set_id").alias("set_id"),
            F.sum("copies").alias("documents"),
            *common_columns,
        )
    )


def _summarize_links(representatives: DataFrame, tile_links: DataFrame) -> DataFrame:
    """Return the per-document link counts and connected component of each equivalence class (``likeness``).

    ``outer_links`` counts matches in other classes. ``inner_links`` counts matches within the class, and is null
    unless its sets meet the threshold with each other. ``component`` is null if neither kind of link applies.
    """
    components = connected_components(
        tile_links.selectExpr("set_id AS src", "root AS dst").distinct()
    )
    degrees = tile_links.groupBy("set_id").agg(F.sum("n_links").alias("outer_links"))
    joined = representatives.join(degrees, "set_id", "left").join(
        components.toDF("set_id", "component"), "set_id", "left"
    )
    link_summary = joined.selectExpr(
        "likeness",
        "outer_links",
        "if(twins_link, documents - 1, NULL) AS inner_links",
        "if(twins_link OR outer_links > 0, coalesce(component, set_id), NULL) AS component",
    )
    return stored(link_summary)


def _visits(prefixes: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each set to the block pairs it is compared in, with ``is_first`` true if its own block is the first.

    A set's partition key (``home``) is the lowest ``set_id`` in its longest posting list, which co-locates near
    duplicates. Oversized partitions are salted into several blocks (``lanes``). Each set is compared against every
    block of the partitions that it shares a posting list with.
    """
    posting_stats = prefixes.groupBy("shingle").agg(
        count("*").alias("length"), F.min("set_id").alias("leader")
    )
    by_set = prefixes.join(
        stored(posting_stats.filter("length > 1")), "shingle"
    ).groupBy("set_id", "n_shingles")
    partition_key = F.min(struct(-col("length"), "leader"))["leader"]
    keyed_sets = stored(
        by_set.agg(partition_key.alias("home"), collect_list("shingle").alias("listed"))
    )

    partition_size = F.sum(greatest("n_shingles", lit(_MIN_LOAD)))
    salt_counts = keyed_sets.groupBy("home").agg(
        least(ceil(partition_size / block_shingles), count("*")).alias("lanes")
    )
    keyed_sets = keyed_sets.join(
        prepare_join_side(salt_counts.filter("lanes > 1")), "home", "left"
    ).fillna({"lanes": 1})
    own_block = xxhash64("home", pmod(xxhash64("set_id"), "lanes"))
    postings = keyed_sets.select(
        "set_id", own_block.alias("block"), explode("listed").alias("shingle")
    )
    shingle_partitions = keyed_sets.select(
        explode("listed").alias("shingle"), "home", "lanes"
    ).distinct()
    assignments = (
        postings.join(shingle_partitions, "shingle").drop("shingle").distinct()
    )
    assignments = assignments.withColumn(
        "lane", explode(expr("sequence(0L, lanes - 1)"))
    )
    other_block = xxhash64("home", "lane")
    return assignments.select(
        "set_id",
        least("block", other_block).alias("first_block"),
        greatest("block", other_block).alias("second_block"),
        (col("block") <= other_block).alias("is_first"),
    )


def _join_tile(tile: pa.Table, is_same_block: bool, threshold_pct: int) -> pa.Table:
    """Join sets within one block or between two, returning each set's matched document count and tree ``root``."""
    set_ids, doc_counts, is_first = (
        tile[name].to_numpy() for name in ("set_id", "documents", "is_first")
    )
    roots = set_ids.copy()
    n_links = np.zeros(len(tile), np.int64)
    for index, matches in find_similar_sets(
        *flatten_list_column(tile["shingles"]), threshold_pct
    ):
        is_counted = (
            matches != index if is_same_block else is_first[matches] != is_first[index]
        )
        n_links[index] = doc_counts[matches[is_counted]].sum()
        matched_roots = roots[matches]
        if matched_roots.min() < matched_roots.max():
            roots[np.isin(roots, matched_roots)] = matched_roots.min()
    return pa.table({"set_id": set_ids, "root": roots, "n_links": n_links})
