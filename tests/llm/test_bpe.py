"""Test the prefix encoder against a reference BPE implementation and the tokenizers library."""

import hashlib
import random
from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetpulse.llm import bpe, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, make_random_texts
from tests.support import collect_by_key, frame


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(queries.resolve_tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def codec() -> bpe.BytePairCodec:
    return bpe.BytePairCodec.from_file(
        queries.resolve_tokenizer_path("byte_bpe_50k.json")
    )


def reference_bpe_encode(word: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = list(word)
    while candidates := [
        (merges.index(pair), pos)
        for pos, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        _, pos = min(candidates)
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_encoder_matches_reference_on_random_merges_including_unreachable_ones(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        pair = tuple(
            rng.choice([token for token in tokens if len(token) <= 3]) for _ in range(2)
        )
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    encoder = bpe.PrefixEncoder(
        {token: token_id for token_id, token in enumerate(tokens)}, merges
    )
    for word in make_random_texts(200, ["a", "b", "aa"]):
        assert [
            tokens[token_id] for token_id in encoder.encode(word)
        ] == reference_bpe_encode(word, merges)


def test_edge_case_texts_match_library_encoding_and_round_trip(spark, library, codec):
    pieces = [
        " ",
        " ",
        "\n",
        "\n",
        "\t",
        " ",
        " ",
        "\x1f",
        "'s",
        "'",
        "the",
        "é",
        "12",
        "!",
        "<|endoftext|>",
        "<",
    ]
    unicode_sample = "".join(
        chr(code) for code in range(0, 0x20000, 7) if not 0xD800 <= code < 0xE000
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *make_random_texts(3000, pieces),
        unicode_sample,
        "ab" * 100_000,
    ]
    encoded_df = bpe.encode(
        make_documents_df(texts).selectExpr("*", "1 AS ids", "2 AS decoded"), codec
    )
    actual = collect_by_key(bpe.decode(encoded_df, codec), "doc_id", "ids", "decoded")
    for doc_id, text in enumerate(texts):
        ids, decoded = actual[doc_id]
        assert (
            np.frombuffer(ids, "<u4").tolist()
            == library.encode(text or "", add_special_tokens=False).ids
        )
        assert decoded == (text or "")


def test_decode_matches_library_for_arbitrary_ids(spark, library, codec):
    rng = np.random.default_rng(1)
    id_lists = [
        [50256, 99999, 64],
        list(range(50257)),
        *(rng.integers(90, 260, 12).tolist() for _ in range(300)),
    ]
    rows = [(n, np.array(ids, "<u4").tobytes()) for n, ids in enumerate(id_lists)] + [
        (-1, None),
        (-2, b"@\0\0\0\1"),
    ]
    expected = {
        n: library.decode(ids, skip_special_tokens=False)
        for n, ids in enumerate(id_lists)
    }
    assert collect_by_key(
        bpe.decode(frame("n INT, ids BINARY", rows), codec), "n", "decoded"
    ) == expected | {-1: "", -2: "a"}


def test_sample_corpus_digests_match_library(spark, sample_source, documents, library):
    actual = collect_by_key(
        queries.bpe_digests(spark, sample_source),
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert len(actual) == len(documents)
    for doc in documents:
        ids = np.array(library.encode(doc["text"], add_special_tokens=False).ids, "<u4")
        hashes = (
            hashlib.sha256(data).hexdigest() for data in (ids, doc["text"].encode())
        )
        assert actual[doc["doc_id"]] == (len(ids), *hashes)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairCodec.from_file(queries.resolve_tokenizer_path("word_bpe_49k.json"))
