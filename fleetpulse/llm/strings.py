"""Vectorized splitting and concatenation of Arrow string arrays, and a per-word result cache."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_CACHE_BYTES = 24 * 2**20


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the ``len(values) + 1`` offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_segments(values: pa.Array, boundaries: np.ndarray) -> pa.Array:
    """Concatenate the values between each pair of consecutive boundaries."""
    data, offsets = flatten_bytes(values)
    return unflatten_bytes(data, offsets[boundaries])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return all words, along with the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.not_equal(words, "")
    return (
        words.filter(is_non_empty),
        pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy(),
    )


class WordCache:
    """Cache of binary results for the first words seen, up to ``max_bytes`` and without eviction.

    Frequent words tend to appear early, so most lookups are cache hits.
    """

    def __init__(self, max_bytes: int = MAX_CACHE_BYTES):
        self.max_bytes = max_bytes
        self.words = self.results = pa.array([], pa.large_binary())

    def lookup(
        self, words: pa.Array, compute: Callable[[list[str]], pa.Array]
    ) -> pa.Array:
        """Return the result for each word, passing only the distinct cache misses to ``compute``."""
        encoded = words.cast(pa.large_binary()).dictionary_encode()
        batch_indices = pc.index_in(self.words, encoded.dictionary)
        hit_indices = batch_indices.drop_null().to_numpy()
        miss_indices = np.setdiff1d(
            np.arange(len(encoded.dictionary)), hit_indices, assume_unique=True
        )
        new_words = encoded.dictionary.take(miss_indices)
        new_results = compute(
            new_words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        results = pa.concat_arrays(
            [self.results.filter(batch_indices.is_valid()), new_results]
        )
        if (
            self.words.nbytes
            + self.results.nbytes
            + new_words.nbytes
            + new_results.nbytes
            <= self.max_bytes
        ):
            self.words = pa.concat_arrays([self.words, new_words])
            self.results = pa.concat_arrays([self.results, new_results])
        return results.take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))[
                encoded.indices.to_numpy()
            ]
        )
