"""Test the compression-based quality classifier on held-out labels and edge cases."""

from statistics import mean

import pyarrow.parquet as pq
import pytest

from fleetpulse.llm import quality, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TABLE_SCHEMAS,
    write_corpus,
    make_documents_df,
    expected_fold,
)
from tests.support import collect_by_key, frame, collect_records, values


@pytest.fixture(scope="module")
def labels(sample_source) -> list[dict]:
    return pq.read_table(f"{sample_source}/labels.parquet").to_pylist()


@pytest.fixture(scope="module")
def scored(spark, sample_source) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in collect_records(queries.document_quality(spark, sample_source))
    }


def test_held_out_predictions_are_accurate_and_calibrated(scored, labels, documents):
    assert len(scored) == len(documents)
    assert all(
        row["held_out"] == (expected_fold(doc_id, 4) == 2)
        for doc_id, row in scored.items()
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in scored.values()
    )
    held_out_pairs = [
        (scored[label["doc_id"]], label["quality"])
        for label in labels
        if scored[label["doc_id"]]["held_out"]
    ]
    assert mean(row["predicted"] for row, label in held_out_pairs if label == 1) >= 0.97
    assert mean(row["predicted"] for row, label in held_out_pairs if label == 0) <= 0.2
    assert mean((row["score"] - label) ** 2 for row, label in held_out_pairs) < 0.03


def test_scores_are_independent_of_held_out_labels_and_metadata(
    spark, scored, labels, documents, tmp_path
):
    flipped_labels = [
        (
            row | {"quality": 1 - row["quality"]}
            if expected_fold(row["doc_id"], 4) == 2
            else row
        )
        for row in labels
    ]
    docs_without_metadata = [
        doc | {"lang": None, "source": None} for doc in reversed(documents)
    ]
    actual_df = queries.document_quality(
        spark,
        write_corpus(tmp_path, documents=docs_without_metadata, labels=flipped_labels),
    )
    assert collect_by_key(actual_df, "doc_id", "score") == pytest.approx(
        {doc_id: row["score"] for doc_id, row in scored.items()}
    )


def test_scoring_uses_full_text_and_handles_edge_cases(
    spark, sample_source, scored, documents
):
    model = queries.train_corpus_quality_model(spark, sample_source)
    texts_by_score = [
        doc["text"]
        for doc in sorted(documents, key=lambda doc: scored[doc["doc_id"]]["score"])
    ]
    good_text = " ".join(texts_by_score[500:505])
    bad_text = " ".join(texts_by_score[:80])
    docs_df = make_documents_df(
        [good_text, good_text + bad_text, good_text, *EDGE_CASE_TEXTS]
    ).selectExpr("*", "'mine' AS quality_score", "1 AS row")
    scores = values(quality.score_quality(docs_df, model), "quality_score")
    assert scores[0] == scores[2] > 0.9 and scores[1] < 0.1 and scores[3:6] == [0, 0, 0]
    assert all(0 <= score <= 1 for score in scores)
    filtered_df = quality.keep_good_documents(docs_df.where("doc_id < 6"), model, 0.7)
    assert values(filtered_df) == [(0, good_text, "mine", 1), (2, good_text, "mine", 1)]


@pytest.mark.parametrize(
    ("given", "low", "high"),
    [
        ([], 0.5, 0.5),
        ([(n, 1) for n in range(12)], 0.7, 1),
        ([(3, 0), (4, 1), (4, 1), (5, None), (None, 1)], 0, 1),
    ],
)
def test_training_succeeds_with_few_labels(spark, given, low, high):
    docs_df = make_documents_df(EDGE_CASE_TEXTS)
    model = quality.train_quality_model(
        docs_df.union(docs_df), frame(TABLE_SCHEMAS["labels"], given)
    )
    scores = values(
        quality.score_quality(docs_df.where("doc_id > 2"), model), "quality_score"
    )
    assert all(low <= score <= high for score in scores)
