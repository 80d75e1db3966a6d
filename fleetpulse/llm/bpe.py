"""Byte-level BPE using dynamic programming over prefixes, producing the same token ids as pairwise merging.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding of its own text.
So among the tokens that end a prefix, exactly one is compatible with the last token of the text before it. An
Aho-Corasick automaton enumerates the candidates through its suffix links, and a single pass records the compatible
token for each prefix. Running time is linear in the text length, even for a single very long word.
"""

import json
import math
import re
import struct
from pathlib import Path
from typing import Self

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, substring
from tokenizers.pre_tokenizers import ByteLevel

from fleetpulse.llm.batches import with_arrow_columns
from fleetpulse.llm.columns import ID_BYTES, ID_TYPE, token_count, text_or_empty
from fleetpulse.llm.strings import (
    WordCache,
    unflatten_bytes,
    flatten_bytes,
    concat_segments,
)

_MAX_CACHED_PAIRS = 300_000

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def encode(docs: DataFrame, codec: "BytePairCodec") -> DataFrame:
    """Add an ``ids`` column with the token ids of the full ``text``, packed as little-endian unsigned 32-bit integers.

    Null and empty texts produce no ids. Special token text is encoded as that token. Each row is encoded independently
    and without a shuffle, including long and duplicate rows. An existing ``ids`` column is replaced, and empty input
    produces empty output.
    """
    return with_arrow_columns(
        docs, lambda texts: [codec.encode(texts)], text_or_empty(), "ids binary"
    )


def decode(encoded_df: DataFrame, codec: "BytePairCodec") -> DataFrame:
    """Add a ``decoded`` column with the text of ``ids``, including special tokens.

    Null decodes to an empty string. Unknown ids and a truncated final id are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    complete_ids = coalesce(
        substring("ids", 1, (token_count("ids") * ID_BYTES).cast("int")), lit(b"")
    )
    return with_arrow_columns(
        encoded_df, lambda ids: [codec.decode(ids)], complete_ids, "decoded string"
    )


def round_trip(docs: DataFrame, codec: "BytePairCodec") -> DataFrame:
    """Compute ``decode(encode(docs))`` in a single UDF pass."""

    def encode_and_decode(texts: pa.Array) -> list:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    return with_arrow_columns(
        docs, encode_and_decode, text_or_empty(), "ids binary, decoded string"
    )


class PrefixEncoder:
    """Encodes a single word, given a vocabulary and its merges in rank order."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.stride = max(vocabulary.values()) + 1
        self.merge_ranks: dict[int, int] = {}
        self.origins = [(-1, -1, -1)] * self.stride
        self.tested: dict[int, bool] = {}
        self.automaton = ahocorasick.Automaton()
        for text, token in vocabulary.items():
            if len(text) == 1:
                self.automaton.add_word(text, (token, 1))
        forward_refs = set()
        for rank, (left_text, right_text) in enumerate(merges):
            left = vocabulary[left_text]
            right = vocabulary[right_text]
            text = left_text + right_text
            undefined_parts = {
                part for part in (left_text, right_text) if part not in self.automaton
            }
            forward_refs |= undefined_parts
            # A merge whose parts are never adjacent is unreachable, so its token must stay out of the automaton.
            if not undefined_parts and self.compatible(left, right):
                if text in forward_refs:
                    raise ValueError(
                        f"the token {text!r} is used by a merge that ranks before its own"
                    )
                self.merge_ranks[left * self.stride + right] = rank
                self.origins[vocabulary[text]] = (rank, left, right)
                self.automaton.add_word(text, (vocabulary[text], len(text)))
        self.automaton.make_automaton()

    def compatible(self, left: int, right: int) -> bool:
        """Check whether two tokens are the BPE encoding of their concatenated text.

        Undoes their merges in reverse order and checks that no merge across the boundary would have applied first.
        """
        rank_limit = math.inf
        while self.merge_ranks.get(left * self.stride + right, math.inf) >= rank_limit:
            (left_rank, _, left_tail), (right_rank, right_head, _) = (
                self.origins[left],
                self.origins[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_tail
            elif right_rank >= 0:
                # Rank ties go to the leftmost merge, so one across the boundary precedes the right token's own merge.
                rank_limit, right = right_rank + 1, right_head
            else:
                return True
        return False

    def encode(self, word: str) -> list[int]:
        """Return the token ids of ``word``. All of its characters must be in the vocabulary."""
        pair_cache, stride = self.tested, self.stride
        last_token = [-1]
        backpointers = [-1]
        resolved_end = -1
        for end, (token, length) in self.automaton.iter(word):
            if end == resolved_end:
                continue
            if start := end + 1 - length:
                pair_key = last_token[start] * stride + token
                is_compatible = pair_cache.get(pair_key)
                if is_compatible is None:
                    is_compatible = pair_cache[pair_key] = self.compatible(
                        last_token[start], token
                    )
                if not is_compatible:
                    continue
            last_token.append(token)
            backpointers.append(start)
            resolved_end = end
        if len(pair_cache) > _MAX_CACHED_PAIRS:
            pair_cache.clear()
        ids, position = [], len(word)
        while position:
            ids.append(last_token[position])
            position = backpointers[position]
        return ids[::-1]


class BytePairCodec:
    """Encodes and decodes Arrow arrays with a byte-level vocabulary and its special tokens."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: list[tuple[str, str]],
        special_tokens: dict[str, int],
    ):
        self.words = PrefixEncoder(vocabulary, merges)
        # Only pre-tokenisation uses the tokenizers library, so that letters and digits follow its Unicode version.
        self.splitter = ByteLevel(add_prefix_space=False)
        self.specials = special_tokens
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self.special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.opens_word = np.arange(256) > ord(" ")
        self.opens_word[
            _UNICODE_SPACE_LEAD_BYTES + [text.encode()[0] for text in special_tokens]
        ] = False
        self.memo = WordCache()
        char_to_byte = _byte_alphabet()
        token_bytes = {
            token: text.translate(char_to_byte).encode("latin-1", "ignore")
            for text, token in vocabulary.items()
        }
        token_bytes |= {token: text.encode() for text, token in special_tokens.items()}
        self.spellings = pa.array(
            [token_bytes.get(token, b"") for token in range(max(token_bytes) + 2)],
            pa.large_binary(),
        )

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a tokenizer file, rejecting settings that would change the ids. Truncation and padding are ignored."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported = [
            model["type"] != "BPE" or config["normalizer"],
            pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True),
            *map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            ),
            *(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            ),
            *(re.search(r"\s", token["content"]) for token in added_tokens),
        ]
        if any(unsupported):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        return cls(
            model["vocab"],
            merges,
            {token["content"]: token["id"] for token in added_tokens},
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as binary-packed token ids.

        No token crosses the start of the last space before a word, so texts are split there and each distinct
        segment is encoded only once.
        """
        data, offsets = flatten_bytes(texts)
        is_space = (data == ord(" ")) | (data == ord("\n"))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = is_space[:-1] & self.opens_word[data[1:]]
        # Don't split before a text's last byte, since the lookahead byte belongs to the next text.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids = self.memo.lookup(
            unflatten_bytes(data, boundaries), self._encode_stretches
        )
        return concat_segments(ids, np.searchsorted(boundaries, offsets))

    def decode(self, ids: pa.Array) -> list[str]:
        """Decode each binary-packed sequence of token ids to text."""
        data, offsets = flatten_bytes(ids)
        token_bytes = self.spellings.take(
            np.minimum(data.view(ID_TYPE), len(self.spellings) - 1)
        )
        return [
            text.decode(errors="replace")
            for text in concat_segments(token_bytes, offsets // ID_BYTES).to_pylist()
        ]

    def _encode_stretches(self, segments: list[str]) -> pa.Array:
        return pa.array(
            map(self._encode_stretch, segments), pa.large_binary(), size=len(segments)
        )

    def _encode_stretch(self, segment: str) -> bytes:
        ids = []
        for part in self.special_pattern.split(segment):
            if part in self.specials:
                ids.append(self.specials[part])
            else:
                for word, _ in self.splitter.pre_tokenize_str(part):
                    ids += self.words.encode(word)
        return struct.pack(f"<{len(ids)}I", *ids)


def _byte_alphabet() -> dict[int, int]:
    """Map code points from U+0100 back to the space and unprintable bytes they represent in byte-level vocabularies."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(remapped_bytes, start=0x100))
