"""Test Kneser-Ney against a recursive reference, and language identification on held-out and unknown-language text."""

import math
import random
import string
from collections import Counter
from statistics import mean
from unittest import mock

import numpy as np
import pytest

from fleetpulse.llm import language, queries
from fleetpulse.llm.kneser_ney import ALPHABET_SIZE, KneserNeyModel, compute_surprisals
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_corpus,
    make_documents_df,
    expected_fold,
)
from tests.support import collect_by_key, frame, collect_records, values


@pytest.fixture(scope="module")
def model(spark, sample_source) -> language.LanguageModel:
    return queries.train_corpus_language_model(spark, sample_source)


def to_code_points(ngrams) -> np.ndarray:
    return np.array(
        [[ord(character) for character in ngram] for ngram in ngrams], np.uint32
    )


def reference_probability(ngram: str, counts: Counter) -> float:
    if not ngram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = reference_probability(
        ngram[1:], Counter(observed[1:] for observed in counts)
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    num_singletons, num_doubletons = (list(counts.values()).count(n) for n in (1, 2))
    discount = (num_singletons + 1) / (num_singletons + 2 * num_doubletons + 2)
    discounted_count = max(counts[ngram] - discount, 0)
    return (
        (discounted_count + discount * len(successor_counts) * lower_order_prob)
        / sum(successor_counts)
        if successor_counts
        else lower_order_prob
    )


def test_kneser_ney_matches_reference_and_sums_to_one():
    text = "".join(random.Random(1).choices("abcd", [8, 4, 2, 1], k=120))
    counts = Counter(text[i : i + 3] for i in range(len(text) - 2))
    fitted_model = KneserNeyModel.fit(
        to_code_points(counts), np.array(list(counts.values()))
    )
    for context in ("aa", "cb", "dd", "za", "zz"):
        ngrams = [context + next_char for next_char in "abcdz"]
        probabilities = (
            2 ** -compute_surprisals([fitted_model], to_code_points(ngrams))[0]
        )
        assert probabilities == pytest.approx(
            [reference_probability(ngram, counts) for ngram in ngrams]
        )
        assert probabilities[:4].sum() + (ALPHABET_SIZE - 4) * probabilities[
            4
        ] == pytest.approx(1)


def test_cross_entropy_is_invariant_to_batching_block_size_case_and_punctuation(
    model, documents
):
    texts = [doc["text"] for doc in documents[:5]] + ["", "The,  end!! 42"]
    unbatched_entropies = np.vstack(
        [model.models.cross_entropies([text]) for text in [*texts[:-1], "the end"]]
    )
    with mock.patch.object(language, "_BLOCK_CHARACTERS", 97):
        assert model.models.cross_entropies(texts) == pytest.approx(unbatched_entropies)


def test_predicts_held_out_languages_without_label_leakage(spark, documents, tmp_path):
    masked_docs = [
        doc | {"lang": "secret"} if expected_fold(doc["doc_id"], 5) == 0 else doc
        for doc in documents
    ]
    predictions_df = queries.document_languages(
        spark, write_corpus(tmp_path, documents=masked_docs)
    )
    rows = collect_by_key(
        predictions_df, "doc_id", "held_out", "lang_pred", "score", "rejected"
    )
    held_out = [
        (doc["lang"], *rows[doc["doc_id"]][1:])
        for doc in documents
        if rows[doc["doc_id"]][0]
    ]
    assert len(held_out) == sum(
        expected_fold(doc["doc_id"], 5) == 0 for doc in documents
    )
    assert mean(lang == predicted for lang, predicted, _, _ in held_out) >= 0.98
    assert mean(score for _, _, score, _ in held_out) > 0.9
    assert mean(rejected for _, _, _, rejected in rows.values()) < 0.01


def test_rejects_gibberish_and_unknown_languages_even_with_valid_prefix(
    spark, model, documents
):
    # Synthetic inputs: random letters, and text in languages that are not in the corpus.
    noise = "".join(random.Random(2).choices(string.ascii_lowercase + "    ", k=50_000))
    unknown_language_texts = [
        "это предложение написано по-русски " * 9,
        "szczęśliwy człowiek przyszedł wczoraj " * 9,
    ]
    predictions_df = language.identify_language(
        make_documents_df(
            [noise[:500], documents[1]["text"] + noise, *unknown_language_texts]
        ),
        model,
    )
    assert all(
        row["lang_rejected"] and row["lang_pred"] in model.models.by_language
        for row in collect_records(predictions_df)
    )


def test_handles_edge_case_rows(spark, model, documents):
    texts = [None, "", "12 + 3 🚚 ́", documents[1]["text"] * 5000, *EDGE_CASE_TEXTS[3:]]
    docs_df = make_documents_df(texts).selectExpr(
        "*", "'mine' AS lang_pred", "1 AS `a.b`"
    )
    predictions = values(
        language.identify_language(docs_df, model),
        "lang_pred",
        "lang_score",
        "lang_rejected",
    )
    assert (
        predictions[:3] == [("und", 0, True)] * 3
        and predictions[3][0] == documents[1]["lang"]
    )
    assert all(lang != "und" and 0 <= score <= 1 for lang, score, _ in predictions[3:])
    filtered_df = language.keep_known_languages(docs_df.where("doc_id < 4"), model)
    assert filtered_df.columns == docs_df.columns and values(
        filtered_df, "doc_id", "lang_pred"
    ) == [(3, "mine")]


@pytest.mark.parametrize(
    ("rows", "wanted"),
    [
        ([], "und"),
        ([("abc", None), (None, "aa"), ("123", "bb")], "und"),
        ([("abc abc", "one")] * 30, "one"),
        ([("abc", "second"), ("abc", "first")], "first"),
    ],
)
def test_trains_on_empty_or_minimal_data(spark, rows, wanted):
    trained_model = language.train_language_model(
        frame("text STRING, lang STRING", rows)
    )
    ((lang, score),) = values(
        language.identify_language(make_documents_df(["abc"]), trained_model),
        "lang_pred",
        "lang_score",
    )
    assert lang == wanted and math.isfinite(score)
