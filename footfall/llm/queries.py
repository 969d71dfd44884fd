"""Corpus jobs that apply the operators to the tables in a data directory. Each takes a session and that directory.

Classifiers are trained on 80% of the documents. The rest are marked ``held_out`` so that accuracy can be evaluated
from the output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from footfall.llm.backoff import score_with_backoff
from footfall.llm.chat import render_per_speaker
from footfall.llm.decontamination import find_contamination
from footfall.llm.frames import is_held_out, stored
from footfall.llm.language import identify_language, fit_language_profiles
from footfall.llm.near_duplicates import find_near_duplicates
from footfall.llm.neighbours import build_index, calibrate, search
from footfall.llm.packing import pack_documents
from footfall.llm.personal_data import (
    PATTERNS,
    load_bundled_examples,
    find_personal_data,
    train_tagger,
)
from footfall.llm.quality import fit_quality_model, score_quality, with_quality_signals
from footfall.llm.toxicity import (
    DEFAULT_THRESHOLD,
    calibrate_thresholds,
    fit_to_sample,
    flag_toxic,
    score_toxicity,
    collect_training_sample,
    with_out_of_fold_scores,
    with_text_hash,
)

MIN_QUALITY_SCORE = 0.3
NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``conversations`` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on positive labels and the unlabelled corpus."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    corpus = stored(with_quality_signals(docs.select("doc_id", "text")).drop("text"))
    model = fit_quality_model(
        corpus, labels.filter(~is_held_out() & (col("quality") == 1))
    )
    return score_quality(corpus, model).select(
        *_prediction_columns(MIN_QUALITY_SCORE), lit(model.prior).alias("prior")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. ``predicted`` uses a threshold of 0.5 and ``flagged`` a per-language one."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    docs = docs.select("doc_id", "lang", "text")
    labels = labels.filter(~is_held_out())
    sample = collect_training_sample(docs, labels)
    scored = stored(
        score_toxicity(with_text_hash(docs), fit_to_sample(sample)).drop("text")
    )
    flagged = flag_toxic(
        scored, calibrate_thresholds(with_out_of_fold_scores(scored, sample), labels)
    )
    return flagged.select(
        *_prediction_columns(DEFAULT_THRESHOLD), "threshold", "flagged"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the verified spans."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    pii_df = find_personal_data(docs, train_tagger(load_bundled_examples(spark)))
    verified_spans = F.filter("spans", lambda span: span["verified"])

    def count_verified(kind: str) -> Column:
        return (
            size(F.filter(verified_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return pii_df.select(
        "doc_id",
        *map(count_verified, PATTERNS),
        sha2(_format_spans(verified_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans"), "kind", "start", "end").alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and the number of documents it directly matches."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a leave-one-out trigram language model."""
    return score_with_backoff(read_corpus_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    return with_ids_checksum(
        pack_documents(read_corpus_table(spark, data_dir, "documents"))
    ).drop("ids")


def with_ids_checksum(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum to packed pieces so that consumers can verify the token ids."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap a benchmark, with a digest of the matching item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours of every 20th vector, and report the recall measured against an exact search."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    index = build_index(vectors)
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    calibration = calibrate(index, queries, NUM_NEIGHBOURS)
    neighbours = search(index, queries, NUM_NEIGHBOURS, calibration.visits)
    return neighbours.withColumn("calibrated_recall", lit(calibration.recall))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_language(
        docs.select("doc_id", "text"),
        fit_language_profiles(docs.filter(~is_held_out())),
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from every participant's perspective, with loss spans formatted as ``start:end``."""
    return render_per_speaker(
        read_corpus_table(spark, data_dir, "conversations")
    ).select(
        "conv_id",
        "part",
        "perspective",
        size("messages").alias("n_turns"),
        size("loss_spans").alias("n_trained_turns"),
        "text",
        _format_spans(col("loss_spans"), "start", "end").alias("loss_spans"),
    )


CORPUS_JOBS = {
    job.__name__: job
    for job in (
        quality_scores,
        toxicity_scores,
        personal_data_spans,
        near_duplicate_groups,
        language_model_scores,
        packed_pieces,
        benchmark_overlap,
        nearest_embeddings,
        document_languages,
        chat_perspectives,
    )
}


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int")
    return [
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]


def _format_spans(spans: Column, *fields: str) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", *(span[name] for name in fields))),
        ",",
    )
