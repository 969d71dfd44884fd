"""End-to-end tests for corpus jobs, checked against reference SQL where possible and on held-out rows otherwise."""

import zlib

import numpy as np
import pandas as pd
import pytest

from footfall.cli import main
from footfall.llm import queries
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def large(data_root):
    return f"{data_root}/sf0.1"


def join_held_out(result_df, data_dir: str, table_name: str) -> pd.DataFrame:
    actual = result_df.toPandas()
    documents = pd.read_parquet(f"{data_dir}/documents.parquet", columns=["doc_id"])
    assert (
        sorted(actual.doc_id) == sorted(documents.doc_id)
        and actual.score.between(0, 1).all()
    )
    assert actual.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in actual.doc_id
    ]
    return actual[actual.held_out].merge(
        pd.read_parquet(f"{data_dir}/{table_name}.parquet"), on="doc_id"
    )


@pytest.mark.parametrize(
    "job", [queries.near_duplicate_groups, queries.benchmark_overlap]
)
def test_exact_jobs_match_reference_sql(spark, small, job):
    assert_matches_sql(job(spark, small), job, small)


@pytest.mark.parametrize(
    ("job", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifier_accuracy_and_per_class_recall_on_held_out_documents(
    spark, large, job, label
):
    held_out = join_held_out(job(spark, large), large, "labels")
    is_correct = held_out.predicted == held_out[label]
    assert (
        is_correct.mean() > 0.97
        and is_correct.groupby(held_out[label]).mean().min() > 0.8
    )


def test_language_id_accuracy_on_held_out_documents(spark, small):
    held_out = join_held_out(
        queries.document_languages(spark, small), small, "documents"
    )
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98


def test_nearest_neighbour_recall_is_at_least_90_percent(spark, large):
    vectors = (
        pd.read_parquet(f"{large}/embeddings.parquet").set_index("vec_id").embedding
    )
    matrix = np.stack(vectors).astype(float)
    actual = queries.nearest_embeddings(spark, large).toPandas()
    assert sorted(set(actual.query_id)) == [
        vec_id for vec_id in vectors.index if vec_id % 20 == 0
    ]
    hits = 0
    for query_id, neighbours in actual.groupby("query_id"):
        scores = pd.Series(
            matrix @ vectors[query_id].astype(float), vectors.index
        ).drop(query_id)
        assert len(neighbours) == 20 and np.allclose(
            neighbours.score, scores[neighbours.vec_id], rtol=1e-12
        )
        hits += neighbours.vec_id.isin(scores.nlargest(20).index).sum()
    assert hits >= 0.9 * len(actual)


def test_pii_is_detected_only_in_documents_with_digits_or_at_sign(spark, small):
    actual = (
        queries.personal_data_spans(spark, small)
        .toPandas()
        .merge(pd.read_parquet(f"{small}/documents.parquet"))
    )
    assert (
        actual.n_email.tolist()
        == actual.text.str.count("@").tolist()
        == actual.spans.str.count("email").tolist()
    )
    assert (
        actual.n_email.any()
        and actual.text[actual.spans != ""].str.contains("[0-9@]").all()
    )


def test_corpus_job_runs_from_cli(spark, small, tmp_path):
    assert (
        main(
            ["chat_perspectives", small, "--save", str(tmp_path / "chats")],
            queries.CORPUS_JOBS,
        )
        == 0
    )
    turns = pd.read_parquet(f"{small}/conversations.parquet")
    assert (
        pd.read_parquet(tmp_path / "chats").n_trained_turns.sum()
        == (turns.role != "system").sum()
    )
