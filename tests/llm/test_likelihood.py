"""Test lattice sums against brute-force segmentation, and document scores against reference SQL."""

import math
from collections import Counter
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from fleetpulse.llm import likelihood, queries
from fleetpulse.llm.lattice import Lattice, Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_corpus,
    expected_fold,
    make_random_texts,
    run_sql,
)
from tests.support import collect_by_key, frame, collect_records, values

SMALL_VOCABULARY = Vocabulary.of(
    {
        b" ": 3,
        b" a": 4,
        b"a": 5,
        b"b": 2,
        b"ab": 3,
        b"bab": 1,
        b" abab": 1,
        "é".encode(): 0.01,
    }
)
ROWS = "doc_id BIGINT, text STRING, held_out BOOLEAN"


def enumerate_segmentations(word: bytes) -> list[list[int]]:
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(SMALL_VOCABULARY.pieces)
        if word.startswith(piece)
    ]
    return (
        [
            [n, *rest]
            for n, piece in prefixes
            for rest in enumerate_segmentations(word[len(piece) :])
        ]
        if word
        else [[]]
    )


def marginal_likelihood(word: str, weights: np.ndarray) -> float:
    return sum(
        weights[pieces].prod()
        for pieces in enumerate_segmentations(f" {word}".encode())
    )


def test_forward_backward_matches_brute_force():
    words = make_random_texts(60, ["a", "b", "ab", "é", "?"], 6)
    counts = np.arange(1, 61)
    lattice = Lattice(pa.array(words), SMALL_VOCABULARY)
    expected = [marginal_likelihood(word, SMALL_VOCABULARY.prior) for word in words]
    assert lattice.log_probabilities(np.log(SMALL_VOCABULARY.prior)) == pytest.approx(
        np.log(expected)
    )
    expected_counts = np.zeros(len(SMALL_VOCABULARY.pieces))
    for word, count, marginal in zip(words, counts, expected):
        for pieces in enumerate_segmentations(f" {word}".encode()):
            np.add.at(
                expected_counts,
                pieces,
                count * SMALL_VOCABULARY.prior[pieces].prod() / marginal,
            )
    assert lattice.expected_uses(
        np.log(SMALL_VOCABULARY.prior), counts
    ) == pytest.approx(expected_counts)


def test_long_word_does_not_underflow():
    (actual,) = Lattice(pa.array(["?" * 20_000]), SMALL_VOCABULARY).log_probabilities(
        np.log(SMALL_VOCABULARY.prior)
    )
    space_logp, unknown_logp = (
        math.log(SMALL_VOCABULARY.prior[SMALL_VOCABULARY.pieces.index(piece)])
        for piece in (b" ", b"?")
    )
    assert actual == pytest.approx(space_logp + 20_000 * unknown_logp)


def test_lattice_depth_is_bounded_by_longest_independent_span():
    lattice = Lattice(pa.array(["babab?" * 10_000, "", "?"]), SMALL_VOCABULARY)
    log_weights = np.log(SMALL_VOCABULARY.prior)
    space_logp, pattern_logp, unknown_logp = (
        math.log(marginal_likelihood(word, SMALL_VOCABULARY.prior))
        for word in ("", "babab?", "?")
    )
    assert lattice.log_probabilities(log_weights) == pytest.approx(
        [space_logp + 10_000 * (pattern_logp - space_logp), space_logp, unknown_logp]
    )
    assert len(lattice.levels) == len("babab") + 1


@pytest.mark.parametrize("frequent_bytes", [0, 200, 10**6])
def test_document_score_sums_word_log_likelihoods_for_any_broadcast_size(
    spark, frequent_bytes
):
    rows = [
        (n, text, n % 3 == 0)
        for n, text in enumerate(
            make_random_texts(40, ["a", "B", "ab", " ", " ", "\n"], 12)
        )
    ]
    rows += [
        (50, "a b", None),
        (50, "a b", None),
        (50, "other", True),
        (None, "ab", False),
        (None, None, False),
    ]
    docs_df = frame(ROWS, rows).selectExpr("*", "1 AS word", "2 AS score", "3 AS count")
    model = likelihood.train_subword_model(
        likelihood.count_words(docs_df), SMALL_VOCABULARY, iterations=1
    )

    def expected_score(text: str | None) -> float:
        words = (text or "").lower().split()
        return sum(
            math.log10(marginal_likelihood(w, np.exp(model.log_weights))) for w in words
        ) + model.log_end / math.log(10)

    scored_df = likelihood.score_documents(
        docs_df, SMALL_VOCABULARY, iterations=1, frequent_bytes=frequent_bytes
    )
    assert Counter(
        (doc_id, round(score, 7))
        for doc_id, score in values(scored_df, "doc_id", "score")
    ) == Counter((doc_id, round(expected_score(text), 7)) for doc_id, text, _ in rows)


def test_duplicate_rows_get_same_score_across_partitions(spark):
    docs_df = spark.range(0, 900, numPartitions=7).selectExpr(
        "bigint(NULL) doc_id", "'ab b' text", "false held_out"
    )
    scored_df = likelihood.score_documents(
        docs_df, SMALL_VOCABULARY, iterations=0, frequent_bytes=0
    )
    assert list(
        Counter(values(scored_df, "n_tokens", "n_known", "round(score, 9)")).values()
    ) == [900]


def test_held_out_texts_are_excluded_from_training(spark):
    def score_training_doc(held_out_text: str) -> float:
        docs_df = frame(ROWS, [(1, "ab abab", False), (2, held_out_text, True)])
        return collect_by_key(
            likelihood.score_documents(docs_df, SMALL_VOCABULARY, iterations=1),
            "doc_id",
            "score",
        )[1]

    assert score_training_doc("b b b b") == pytest.approx(score_training_doc("abab ab"))


def test_counts_match_reference_sql_and_training_improves_held_out_scores(
    spark, documents, tmp_path
):
    edge_case_docs = [
        {"doc_id": -n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS, 1)
    ]
    corpus_dir = write_corpus(tmp_path, documents=documents + edge_case_docs)
    actual = {
        row["doc_id"]: row
        for row in collect_records(queries.document_likelihoods(spark, corpus_dir))
    }
    expected = run_sql(corpus_dir, queries.WORD_COUNT_SCORES_SQL).to_pylist()
    assert len(actual) == len(expected)
    for row in expected:
        assert row["held_out"] == (expected_fold(row["doc_id"], 5) == 1)
        assert {name: actual[row["doc_id"]][name] for name in row} == pytest.approx(row)
    assert all(-math.inf < row["score"] < 0 for row in actual.values())

    vocabulary = Vocabulary.from_sentencepiece(
        queries.resolve_tokenizer_path("piece_bpe_32k.model")
    )
    held_out_df = frame(
        ROWS,
        [
            (doc["doc_id"], doc["text"], True)
            for doc in documents
            if expected_fold(doc["doc_id"], 5) == 1
        ],
    )
    untrained_scores = collect_by_key(
        likelihood.score_documents(held_out_df, vocabulary, iterations=0),
        "doc_id",
        "score",
    )
    assert (
        mean(
            actual[doc_id]["score"] / score
            for doc_id, score in untrained_scores.items()
        )
        < 0.75
    )
