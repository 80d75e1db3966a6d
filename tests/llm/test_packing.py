"""Test that packed sequences reassemble into the tokenizer's token IDs."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetpulse.llm import packing, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, make_random_texts
from tests.support import (
    assert_same_rows,
    collect_by_key,
    frame,
    collect_records,
    values,
)


def make_tokenized_df(doc_lengths: list[tuple[int | None, int | None]]):
    rows = [
        (doc_id, None if n is None else np.arange(n, dtype="<u4").tobytes())
        for doc_id, n in doc_lengths
    ]
    return frame("doc_id BIGINT, ids BINARY", rows)


def test_chunks_reassemble_into_reference_token_ids(spark, documents):
    fragments = [
        " ",
        "\n",
        " ",
        "'s",
        "'",
        "A",
        "Σ",
        "e",
        "́",
        "1",
        ".",
        "<|endoftext|>",
        "漢",
    ]
    latin_fragments = [
        *map(chr, [*range(0x21, 0x7F), *range(0xA1, 0x100)]),
        *[" "] * 60,
        "<|endoftext|>",
        "'ll",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *make_random_texts(400, fragments),
        *make_random_texts(2000, latin_fragments),
        *(doc["text"] for doc in documents[:200]),
    ]
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path("word_bpe_49k.json"))
    chunks = collect_records(
        queries.pack_documents(make_documents_df(texts)).orderBy("doc_id", "start")
    )
    tokens_by_doc = defaultdict(list)
    for chunk in chunks:
        assert (
            chunk["start"] == len(tokens_by_doc[chunk["doc_id"]])
            and chunk["offset"] == 0
        )
        assert chunk["length"] == 1 << chunk["bucket"] == len(chunk["ids"]) // 4 <= 2048
        assert chunk["ids_crc32"] == zlib.crc32(chunk["ids"])
        tokens_by_doc[chunk["doc_id"]] += np.frombuffer(chunk["ids"], "<u4").tolist()
    assert list(tokens_by_doc.values()) == [
        tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for t in texts
    ]
    assert all(
        chunk["doc_tokens"] == len(tokens_by_doc[chunk["doc_id"]]) for chunk in chunks
    )
    assert len({chunk["sequence_id"] for chunk in chunks}) == len(chunks)


def test_documents_are_split_into_power_of_two_chunks(spark):
    packed_df = packing.pack_sequences(
        make_tokenized_df([(1, 2 * 2048 + 452)])
    ).orderBy("start")
    assert values(packed_df, "length") == [2048, 2048, 256, 128, 64, 4]
    assert values(
        packing.pack_sequences(make_tokenized_df([(1, 3)]), max_length=1), "length"
    ) == [1, 1, 1]


def test_whitespace_preserving_tokenizer_encodes_full_texts(spark):
    path = queries.resolve_tokenizer_path("byte_bpe_50k.json")
    actual = collect_by_key(
        packing.tokenize(
            make_documents_df(EDGE_CASE_TEXTS).selectExpr("*", "0 AS IDS"), path
        ),
        "doc_id",
        "ids",
    )
    expected = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in EDGE_CASE_TEXTS], add_special_tokens=False
    )
    assert actual == {
        n: np.array(encoding.ids, "<u4").tobytes()
        for n, encoding in enumerate(expected)
    }


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    tokenized_df = make_tokenized_df(
        [(1, 3), (1, 3), (None, 2), (2, None), (3, 0)]
    ).selectExpr("*", "9 AS start", "9 AS shard")
    packed_rows = values(
        packing.pack_sequences(tokenized_df).orderBy("doc_id", "start"),
        "doc_id",
        "start",
        "length",
        "sequence_id",
    )
    assert [row[:3] for row in packed_rows] == [
        (None, 0, 2),
        (1, 0, 2),
        (1, 0, 2),
        (1, 2, 1),
        (1, 2, 1),
    ]
    assert len({row[3] for row in packed_rows}) == 5
    assert (
        values(
            packing.pack_sequences(tokenized_df.where("doc_id > 1"), end_id=7), "ids"
        )
        == [b"\7\0\0\0"] * 2
    )


def test_sequence_ids_are_ordered_by_bucket_and_independent_of_partitioning(
    spark, tmp_path
):
    tokenized_df = make_tokenized_df([(n, n % 50) for n in range(3000)])
    packed_df = packing.pack_sequences(tokenized_df, max_length=16)
    assert_same_rows(
        packing.pack_sequences(tokenized_df.repartition(5), max_length=16), packed_df
    )
    buckets = values(packed_df.orderBy("sequence_id"), "bucket")
    assert buckets == sorted(buckets)
    packing.write_buckets(packed_df, str(tmp_path / "out"))
    assert {path.name for path in tmp_path.glob("out/length=*")} == {
        f"length={1 << n}" for n in range(5)
    }


def test_max_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError):
        packing.pack_sequences(make_tokenized_df([]), max_length=1000)
