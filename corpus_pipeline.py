"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the data directory. Each result is materialized as Parquet
in the cluster's shared directory and read back, so no stage is recomputed.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from footfall.cli import main
from footfall.llm.decontamination import drop_contaminated, find_contamination
from footfall.llm.frames import is_held_out, deduplicate_by_doc_id, stored
from footfall.llm.language import (
    UNDETERMINED_LANGUAGE,
    identify_language,
    fit_language_profiles,
)
from footfall.llm.near_duplicates import find_near_duplicates, deduplicate_by_group
from footfall.llm.packing import pack_documents
from footfall.llm.personal_data import (
    load_bundled_examples,
    find_personal_data,
    train_tagger,
)
from footfall.llm.queries import with_ids_checksum, read_corpus_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Below this score, most of a text's frequent n-grams match no profile, so its language is treated as unknown.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters or match no profile, and set ``lang`` to the detected language.

    Profiles are fitted on the documents in ``data_dir`` that have a ``lang``; if there are none, no text matches. This
    stage and the next three drop columns outside ``DOCUMENT_COLUMNS`` and return no rows for empty input.
    """
    profiles = fit_language_profiles(
        read_corpus_table(spark, data_dir, "documents").filter(~is_held_out())
    )
    scored = identify_language(docs.select(*DOCUMENT_COLUMNS), profiles)
    known = scored.filter(
        (col("lang_pred") != UNDETERMINED_LANGUAGE)
        & (col("score") >= MIN_LANGUAGE_SCORE)
    )
    return known.withColumn("lang", col("lang_pred")).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group. Texts without words are ungrouped and kept.

    Rows with a null ``doc_id`` are dropped, and duplicate ids are resolved by keeping the longest text.
    """
    docs = deduplicate_by_doc_id(docs.select(*DOCUMENT_COLUMNS))
    return deduplicate_by_group(docs, find_near_duplicates(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop all rows of documents that contain a benchmark passage. Rows with a null text or id are kept."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return drop_contaminated(
        docs, find_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``. All rows are kept, and null texts stay null."""
    tagged = find_personal_data(
        docs.select(*DOCUMENT_COLUMNS), train_tagger(load_bundled_examples(spark))
    )
    redacted = tagged.withColumns(
        {"text": col("redacted"), "n_chars": length("redacted").cast("long")}
    )
    return redacted.select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize every row, treating null text as empty, and return the packed sequence segments with their token ids."""
    return with_ids_checksum(pack_documents(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in the data directory."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs


if __name__ == "__main__":
    sys.exit(main(jobs={"run": run}))
