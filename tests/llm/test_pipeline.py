"""Test the corpus pipeline end to end, and every query on empty and malformed tables."""

import random
import string

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fleetpulse.llm import queries, simhash
from fleetpulse.llm.strings import WordCache
from tests.llm.corpus import EDGE_CASE_TEXTS, write_corpus
from tests.support import assert_same_rows, values

# Expected row count of each query on the malformed tables below.
MALFORMED_INPUT_ROW_COUNTS = {
    queries.document_likelihoods: 26,
    queries.bpe_digests: 26,
    queries.document_quality: 26,
    queries.document_languages: 26,
    queries.near_duplicates: 26,
    queries.highest_inner_products: 1,
    queries.nearest_embeddings: 1,
    queries.page_texts: 4,
}


def test_each_stage_filters_expected_documents(
    spark, sample_source, documents, tmp_path
):
    labels = pq.read_table(f"{sample_source}/labels.parquet").to_pylist()
    good_ids, bad_ids = (
        {row["doc_id"] for row in labels if row["quality"] == label} for label in (1, 0)
    )
    original = max(
        (doc for doc in documents if doc["doc_id"] in good_ids),
        key=lambda doc: len(doc["text"]),
    )
    # Synthetic documents: gibberish, null text, an exact duplicate and a near-duplicate.
    noise = "".join(random.Random(1).choices(string.ascii_lowercase + "    ", k=900))
    synthetic_texts = [noise, None, original["text"], f"{original['text']} The end."]
    rows = (
        documents
        + [
            {"doc_id": 10**6 + n, "text": text}
            for n, text in enumerate(synthetic_texts)
        ]
        + documents[:9]
    )
    corpus_dir = write_corpus(
        tmp_path, ", row INT, ids STRING", documents=rows, labels=labels
    )

    docs_df = queries.read_table(spark, corpus_dir, "documents")
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, corpus_dir)
        result_df.write.parquet(str(tmp_path / name))
        result_df = spark.read.parquet(str(tmp_path / name))
        assert (
            result_df.dtypes == docs_df.dtypes
            and result_df.exceptAll(docs_df).isEmpty()
        )
        ids_by_stage.append(values(docs_df := result_df, "doc_id"))
    after_language, after_quality, after_dedup = map(set, ids_by_stage)
    assert {doc_id - 10**6 for doc_id in after_language if doc_id >= 10**6} == {2, 3}
    assert len(good_ids & after_quality) > 0.98 * len(good_ids) and len(
        bad_ids & after_quality
    ) < 0.1 * len(bad_ids)
    quality_filtered_df = spark.read.parquet(str(tmp_path / "quality_classifier"))
    components_df = simhash.find_near_duplicate_groups(quality_filtered_df)
    assert sorted(ids_by_stage[-1]) == sorted(
        set(values(components_df, "component_id"))
    ) and max(after_dedup) < 10**6 <= max(after_quality)
    assert_same_rows(
        corpus_pipeline.run(spark, corpus_dir), queries.pack_documents(docs_df)
    )


@pytest.mark.parametrize(
    "query",
    [*MALFORMED_INPUT_ROW_COUNTS, queries.packed_sequences, corpus_pipeline.run],
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert values(query(spark, write_corpus(tmp_path))) == []


@pytest.mark.parametrize("query", [*MALFORMED_INPUT_ROW_COUNTS, corpus_pipeline.run])
def test_handles_nulls_duplicates_and_column_name_collisions(spark, tmp_path, query):
    corpus_dir = write_corpus(
        tmp_path,
        ", held_out STRING, score STRING, ids INT, fingerprint INT, rank INT, row INT",
        documents=2
        * [
            {},
            *(
                {"doc_id": n, "text": text, "lang": "xx"}
                for n, text in enumerate(EDGE_CASE_TEXTS)
            ),
        ],
        labels=2
        * [{}, {"doc_id": 3}, *({"doc_id": n, "quality": 1} for n in range(4, 12))],
        embeddings=2
        * [
            {},
            {"vec_id": 50},
            {"vec_id": 0, "embedding": [1.0]},
            {"vec_id": 1, "embedding": [2.0]},
        ],
        pages=2 * [{}, {"page_id": 1, "html": "<article><p>Some text.</p></article>"}],
    )
    actual = values(query(spark, corpus_dir))
    assert len(actual) == MALFORMED_INPUT_ROW_COUNTS.get(query, len(actual)) > 0


def test_word_cache_respects_size_limit_and_stays_correct_when_full():
    cache, cache_misses = WordCache(max_bytes=200), []

    def compute(words: list[str]) -> pa.Array:
        cache_misses.append(words)
        return pa.array([word.upper() for word in words], pa.large_binary())

    for words in (
        ["a", "b", "a"],
        ["c", "b"],
        [],
        [*string.ascii_lowercase[::-1]],
        ["z", "a"],
    ):
        assert cache.lookup(pa.array(words, pa.string()), compute).to_pylist() == [
            w.upper().encode() for w in words
        ]
    assert cache_misses[:2] == [["a", "b"], ["c"]] and cache_misses[-1] == ["z"]
    assert (
        cache.words.to_pylist() == [b"a", b"b", b"c", b"z"]
        and cache.words.nbytes + cache.results.nbytes <= 200
    )
