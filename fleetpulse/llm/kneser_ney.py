"""An interpolated Kneser-Ney character model, stored as sorted arrays of 64-bit hashes."""

from collections.abc import Collection
from dataclasses import dataclass
from typing import Self

import numpy as np

# Unigrams back off to a uniform distribution over all Unicode code points.
ALPHABET_SIZE = 0x110000

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each row of code points. Rows of different lengths hash differently, so all orders can share one table."""
    hashes = np.ones(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes *= _HASH_MULTIPLIER
        hashes += column
    return hashes


@dataclass(frozen=True)
class HashTable:
    """A lookup table from hash to value, backed by sorted arrays and binary search."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, parts: list[tuple[np.ndarray, np.ndarray]]) -> Self:
        """Build a table by merging ``(hashes, values)`` array pairs."""
        hashes, values = map(np.concatenate, zip(*parts))
        order = np.argsort(hashes)
        return cls(hashes[order], values[order])

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Return the value for each hash, or ``default`` if it is missing."""
        indices = np.searchsorted(self.hashes[:-1], hashes)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class KneserNeyModel:
    """The discounted probability of each observed n-gram and the backoff weight of each observed context."""

    discounted: HashTable
    left_over: HashTable

    @classmethod
    def fit(cls, ngrams: np.ndarray, counts: np.ndarray) -> Self:
        """Fit the model from the distinct highest-order n-grams, given as rows of code points, and their counts.

        Lower orders use continuation counts: the number of distinct characters that precede the n-gram. Each order
        has its own discount, from Ney's estimate.
        """
        discounted_probs, backoff_weights = [], []
        while ngrams.shape[1]:
            num_singletons = np.sum(counts == 1)
            num_doubletons = np.sum(counts == 2)
            discount = (num_singletons + 1) / (num_singletons + 2 * num_doubletons + 2)
            context_hashes, context_indices, num_successors = np.unique(
                hash_ngrams(ngrams[:, :-1]), return_inverse=True, return_counts=True
            )
            context_totals = np.bincount(context_indices, counts)
            discounted_probs.append(
                (
                    hash_ngrams(ngrams),
                    (counts - discount) / context_totals[context_indices],
                )
            )
            backoff_weights.append(
                (context_hashes, discount * num_successors / context_totals)
            )
            _, first_indices, counts = np.unique(
                hash_ngrams(ngrams[:, 1:]), return_index=True, return_counts=True
            )
            ngrams = ngrams[first_indices, 1:]
        return cls(HashTable.of(discounted_probs), HashTable.of(backoff_weights))


def compute_surprisals(
    models: Collection[KneserNeyModel], ngrams: np.ndarray
) -> np.ndarray:
    """Compute, for each model, the surprisal in bits of each n-gram's last character given its context.

    Hashes are deduplicated and looked up in ascending order for cache locality.
    """
    probabilities = np.full((len(models), len(ngrams)), 1 / ALPHABET_SIZE)
    for start in reversed(range(ngrams.shape[1])):
        context_hashes, context_indices = np.unique(
            hash_ngrams(ngrams[:, start:-1]), return_inverse=True
        )
        suffix_hashes, suffix_indices = np.unique(
            hash_ngrams(ngrams[:, start:]), return_inverse=True
        )
        for probability, model in zip(probabilities, models):
            probability *= model.left_over.get(context_hashes, 1.0)[context_indices]
            probability += model.discounted.get(suffix_hashes, 0.0)[suffix_indices]
    return -np.log2(probabilities)
