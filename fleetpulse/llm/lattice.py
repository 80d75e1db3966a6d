"""Word segmentation lattices over a fixed subword vocabulary, with forward-backward computed in log space."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from fleetpulse.llm.strings import flatten_bytes

# SentencePiece marks the start of a word with this character. This module uses a leading space instead.
_WORD_BOUNDARY_MARKER = "▁"

# No unigram model has a log probability below this. Lower scores are the negated merge ranks of a BPE model.
_MIN_LOG_PROBABILITY = -100


@dataclass(frozen=True)
class Vocabulary:
    """Subword ``pieces`` with their ``prior`` probabilities, and a byte-level trie stored as sorted arrays."""

    pieces: list[bytes]
    prior: np.ndarray
    branches: np.ndarray
    children: np.ndarray
    piece_at: np.ndarray

    @classmethod
    def of(cls, weights: dict[bytes, float]) -> Self:
        """Build a vocabulary from piece weights, normalising them to probabilities.

        Missing single bytes are added with the minimum weight, so that every word can be segmented.
        """
        weights = (
            dict.fromkeys((bytes([byte]) for byte in range(256)), min(weights.values()))
            | weights
        )
        transitions, node_to_piece = {}, {}
        for piece_id, piece in enumerate(weights):
            node = 0
            for byte in piece:
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            node_to_piece[node] = piece_id
        prior = np.array(list(weights.values()))
        transition_keys, child_nodes = np.array(sorted(transitions.items())).T.copy()
        node_piece_ids = np.array(
            [node_to_piece.get(node, -1) for node in range(len(transitions) + 1)]
        )
        return cls(
            list(weights),
            prior / prior.sum(),
            transition_keys,
            child_nodes,
            node_piece_ids,
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> Self:
        """Load a vocabulary from a SentencePiece model file.

        Unigram scores are log probabilities; BPE ranks are converted to probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        piece_ids = [
            i
            for i in range(model.vocab_size())
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([model.get_score(i) for i in piece_ids])
        ranks = np.argsort(np.argsort(-scores, kind="stable"))
        weights = (
            np.exp(scores) if scores.min() >= _MIN_LOG_PROBABILITY else 1 / (ranks + 1)
        )
        pieces = (
            model.id_to_piece(i).replace(_WORD_BOUNDARY_MARKER, " ").encode()
            for i in piece_ids
        )
        return cls.of(dict(zip(pieces, weights.tolist())))


class Lattice:
    """Segmentation lattice for a batch of words, with one edge between byte positions per piece occurrence.

    A position that no piece spans is a cut point that every segmentation passes through, so a word's probability is
    the product over the spans between cut points. The forward and backward passes are vectorised across all spans and
    advance one position at a time, so they need few steps even for text written without spaces.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        # Append a separator that is never matched to a piece, so that each word has its own end position.
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise(" ", words.cast(pa.string()), "\n", "")
        )
        word_mask = data != ord("\n")
        starts, ends, piece_ids = _find_piece_occurrences(data, word_mask, vocabulary)
        coverage = np.cumsum(
            np.bincount(starts + 1, minlength=len(data))
            - np.bincount(ends, minlength=len(data))
        )
        cut_points = np.flatnonzero(coverage == 0)
        edge_span_ids = np.cumsum(coverage == 0)[starts] - 1
        span_ids = np.flatnonzero(word_mask[cut_points])
        self.word_of_stretch = (
            np.searchsorted(offsets, cut_points[span_ids], side="right") - 1
        )
        # Offset positions by their span index, so that adjacent spans do not share an end and start node.
        self.first = cut_points[span_ids] + span_ids
        self.last = cut_points[span_ids + 1] + span_ids
        self.size = len(data) + len(cut_points)
        depths = ends - cut_points[edge_span_ids]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        self.starts = (starts + edge_span_ids)[order]
        self.ends = (ends + edge_span_ids)[order]
        self.pieces = piece_ids[order]
        self.levels = np.cumsum(np.bincount(depths)).tolist()

    def log_probabilities(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each word, marginalised over all its segmentations."""
        return np.bincount(
            self.word_of_stretch, self._forward(log_weights[self.pieces])[self.last]
        )

    def expected_uses(
        self, log_weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting each word by its entry in ``word_counts``."""
        edge_weights = log_weights[self.pieces]
        forward = self._forward(edge_weights)
        backward = np.full(self.size, -np.inf)
        backward[self.last] = (
            np.log(word_counts)[self.word_of_stretch] - forward[self.last]
        )
        for high, low in pairwise(reversed(self.levels)):
            np.logaddexp.at(
                backward,
                self.starts[low:high],
                backward[self.ends[low:high]] + edge_weights[low:high],
            )
        edge_counts = np.exp(forward[self.starts] + edge_weights + backward[self.ends])
        return np.bincount(self.pieces, edge_counts, len(log_weights))

    def _forward(self, edge_weights: np.ndarray) -> np.ndarray:
        forward = np.full(self.size, -np.inf)
        forward[self.first] = 0
        for low, high in pairwise(self.levels):
            np.logaddexp.at(
                forward,
                self.ends[low:high],
                forward[self.starts[low:high]] + edge_weights[low:high],
            )
        return forward


def _find_piece_occurrences(
    data: np.ndarray, word_mask: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return the start, end and piece id of every match within the bytes selected by ``word_mask``.

    The trie traversal is vectorised across all start positions.
    """
    starts = np.flatnonzero(word_mask)
    ends = starts
    nodes = np.zeros_like(starts)
    edges = [np.zeros((3, 0), np.int64)]
    while len(starts):
        transition_keys = nodes * 256 + data[ends]
        indices = np.searchsorted(vocabulary.branches[:-1], transition_keys)
        matched = np.flatnonzero(
            (vocabulary.branches[indices] == transition_keys) & word_mask[ends]
        )
        starts = starts[matched]
        ends = ends[matched] + 1
        nodes = vocabulary.children[indices[matched]]
        piece_ids = vocabulary.piece_at[nodes]
        edges.append(
            np.stack([starts, ends, piece_ids]).compress(piece_ids >= 0, axis=1)
        )
    return np.concatenate(edges, axis=1)
