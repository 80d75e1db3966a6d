"""Document likelihood under a unigram subword model, marginalised over all segmentations.

The pieces come from an existing vocabulary. Its scores are the initial weights, which expectation maximisation (EM)
fits to all training words. No piece spans two words, so a document's lattice is a chain of word lattices and its
probability is the product of theirs. Each distinct word in the corpus is therefore scored only once.

Text is split on ASCII whitespace, A to Z are lowercased, and one end token is appended to every document.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    lit,
    log10,
    log2,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from fleetpulse.cluster import checkpoint
from fleetpulse.llm.batches import map_batches, with_arrow_columns
from fleetpulse.llm.columns import text_or_empty
from fleetpulse.llm.lattice import Lattice, Vocabulary
from fleetpulse.llm.strings import flatten_bytes, split_words

# The end token is stored alongside the words as the empty string, which cannot collide with a real word.
END = ""

# Strength of the vocabulary prior, as a total pseudo-count of pieces.
PRIOR_PIECES = 1000

_LATTICE_BYTES = 2**17
_SUM_COLUMNS = ("n_known", "base_score", "score")


@dataclass(frozen=True)
class SubwordModel:
    """Unigram model holding the natural log probabilities of the vocabulary pieces and the end token."""

    vocabulary: Vocabulary
    log_weights: np.ndarray
    log_end: float

    def log10_probabilities(self, words: pa.Array) -> np.ndarray:
        """Return the log10 marginal probability of each word or end token."""
        log_probs = [
            lattice.log_probabilities(self.log_weights)
            for _, lattice in self._lattices(words)
        ]
        return np.where(
            pc.equal(words, END), self.log_end, np.concatenate(log_probs)
        ) / math.log(10)

    def expected_uses(self, words: pa.Array, counts: pa.Array) -> list[np.ndarray]:
        """Return the ids and expected counts of the pieces used to segment ``words`` (the E-step)."""
        counts = counts.to_numpy()
        piece_counts = sum(
            lattice.expected_uses(self.log_weights, counts[batch])
            for batch, lattice in self._lattices(words)
        )
        return [np.flatnonzero(piece_counts), piece_counts[piece_counts > 0]]

    def _lattices(self, words: pa.Array) -> Iterator[tuple[slice, Lattice]]:
        batch_bounds = (
            np.flatnonzero(np.diff(flatten_bytes(words)[1][:-1] // _LATTICE_BYTES)) + 1
        )
        for start, end in pairwise([0, *batch_bounds.tolist(), len(words)]):
            yield slice(start, end), Lattice(words[start:end], self.vocabulary)


def count_words(docs: DataFrame) -> DataFrame:
    """Return each distinct ``word`` with its total ``occurrences`` and its ``count`` excluding ``held_out`` rows."""

    def count_batch(texts: pa.Array, held_out: pa.Array) -> list:
        words, word_indices, doc_indices = _dictionary_encode_tokens(texts)
        train_mask = ~held_out.to_numpy(zero_copy_only=False)[doc_indices]
        return [
            words,
            np.bincount(word_indices),
            np.bincount(word_indices[train_mask], minlength=len(words)),
        ]

    partial_counts = map_batches(
        _normalise_inputs(docs).drop("doc_id"),
        count_batch,
        "word string, occurrences long, count long",
    )
    return partial_counts.groupBy("word").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("count").alias("count")
    )


def train_subword_model(
    word_counts: DataFrame, vocabulary: Vocabulary, iterations: int = 3
) -> SubwordModel:
    """Fit the piece weights to the output of ``count_words`` with EM, running one Spark job per iteration.

    With zero iterations or no words, the model uses the vocabulary's prior.
    """

    def build_model(piece_counts: np.ndarray | int, end_count: int) -> SubwordModel:
        weights = piece_counts + PRIOR_PIECES * vocabulary.prior
        total = weights.sum() + end_count + 1
        return SubwordModel(
            vocabulary, np.log(weights / total), math.log((end_count + 1) / total)
        )

    train_words = word_counts.where("count > 0").select("word", "count")
    num_docs = (
        train_words.where(col("word") == END).select(F.sum("count")).first()[0] or 0
    )
    model = build_model(0, 0)
    for _ in range(iterations):
        partial_counts = map_batches(
            train_words.where(col("word") != END),
            model.expected_uses,
            "piece long, uses double",
        )
        totals = (
            partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
        )
        model = build_model(
            np.bincount(totals["piece"], totals["uses"], len(vocabulary.pieces)),
            num_docs,
        )
    return model


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    iterations: int = 3,
    frequent_bytes: int = 24 * 2**20,
) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``, ``held_out``), training on all rows that are not held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (a baseline log10 probability from word counts with add-0.5 smoothing) and ``score`` (the model's
    log10 probability).

    The most frequent words, up to ``frequent_bytes`` in total, are broadcast; the rest are joined. This keeps hot keys
    out of the shuffle and does not change the result. A null or empty text is scored as just the end token, and a null
    ``held_out`` is treated as false. Each duplicate row counts towards training and gets its own output row. Texts are
    never truncated, extra columns are ignored, and empty input produces an empty result.
    """
    word_counts = checkpoint(count_words(docs))
    train_tokens, num_distinct = word_counts.selectExpr(
        "coalesce(sum(count), 0)", "count_if(count > 0)"
    ).first()
    model = train_subword_model(word_counts, vocabulary, iterations)
    word_scores = checkpoint(
        with_arrow_columns(
            word_counts,
            lambda words: [model.log10_probabilities(words)],
            col("word"),
            "score double",
        )
    ).withColumns(
        {
            "n_known": (col("count") > 0).cast("long"),
            "base_score": log10(
                (col("count") + 0.5) / (train_tokens + 0.5 * (num_distinct + 1))
            ),
        }
    )
    partial_scores = _score_frequent_and_emit_rare_words(
        _normalise_inputs(docs), _select_frequent_words(word_scores, frequent_bytes)
    )
    # Document-level rows have a null word, so salt their join key to avoid skew. The space ensures no word matches it.
    salted = partial_scores.withColumn(
        "word", coalesce("word", concat_ws(" ", lit(""), "doc_id", "row_hash"))
    )
    joined = salted.join(
        word_scores.select("word", struct(*_SUM_COLUMNS).alias("rare")), "word", "left"
    )
    totals = joined.groupBy("doc_id", "held_out", "row_hash").agg(
        count("n_tokens").alias("copies"),
        F.max("n_tokens").alias("n_tokens"),
        *(F.sum(coalesce(name, f"rare.{name}")).alias(name) for name in _SUM_COLUMNS),
    )
    return totals.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        "doc_id",
        "held_out",
        "n_tokens",
        expr("n_known div copies AS n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        expr("base_score / copies AS base_score"),
        expr("score / copies AS score"),
    )


def _normalise_inputs(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        coalesce("held_out", lit(False)).alias("held_out"),
    )


def _dictionary_encode_tokens(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, plus the dictionary index and document index of each token occurrence."""
    words, doc_indices = split_words(pc.ascii_lower(texts))
    encoded = pa.concat_arrays(
        [words, pa.array([END] * len(texts), words.type)]
    ).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.concatenate([doc_indices, np.arange(len(texts))]),
    )


def _select_frequent_words(word_scores: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the words in the highest frequency bands that fit within ``max_bytes``. There are at most 128 bands."""
    banded = word_scores.withColumn("band", floor(2 * log2("occurrences")))
    row_bytes = octet_length("word") + 4 + 8 * len(_SUM_COLUMNS)
    sizes = sorted(banded.groupBy("band").agg(F.sum(row_bytes)).collect(), reverse=True)
    top_bands = [
        band
        for (band, _), total in zip(sizes, accumulate(size for _, size in sizes))
        if total <= max_bytes
    ]
    return (
        banded.where(col("band").isin(top_bands))
        .select("word", *_SUM_COLUMNS)
        .toArrow()
        .combine_chunks()
    )


def _score_frequent_and_emit_rare_words(
    docs: DataFrame, frequent_words: pa.Table
) -> DataFrame:
    """Emit one row per document with its partial sums over frequent words, plus one row per remaining token."""

    def score_batch(
        doc_ids: pa.Array, texts: pa.Array, held_out: pa.Array, row_hashes: pa.Array
    ) -> list:
        words, word_indices, doc_indices = _dictionary_encode_tokens(texts)
        lookup_indices = pc.index_in(frequent_words["word"], words)
        matched = frequent_words.filter(lookup_indices.is_valid())
        matched_indices = lookup_indices.drop_null().to_numpy()
        rare_positions = np.flatnonzero(
            ~np.isin(word_indices, matched_indices, kind="table")
        )
        sums = [np.bincount(doc_indices)]
        for name in _SUM_COLUMNS:
            sums.append(
                np.bincount(
                    doc_indices,
                    np.bincount(matched_indices, matched[name], len(words))[
                        word_indices
                    ],
                )
            )
        row_indices = np.concatenate(
            [np.arange(len(texts)), doc_indices[rare_positions]]
        )
        return [
            *(column.take(row_indices) for column in (doc_ids, held_out, row_hashes)),
            pa.concat_arrays(
                [
                    pa.nulls(len(texts), words.type),
                    words.take(word_indices[rare_positions]),
                ]
            ),
            *(
                pa.array(
                    values[row_indices], mask=np.arange(len(row_indices)) >= len(texts)
                )
                for values in sums
            ),
        ]

    key_schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, row_hash long"
    schema = f"{key_schema}, word string, n_tokens long, n_known long, base_score double, score double"
    # Duplicate rows are aggregated together and later exploded again. Hashing the partition id bounds the group size.
    return map_batches(
        docs.withColumn("row_hash", xxhash64("text", spark_partition_id())),
        score_batch,
        schema,
    )
