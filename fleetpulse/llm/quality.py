"""Classify text quality by comparing compressed sizes under dictionaries trained on good and on bad text.

The labelled sample is split into folds. Each fold gets a pair of zstandard dictionaries trained on the other folds,
so the calibration curve from size difference to probability is fitted on out-of-fold texts. Scoring uses the mean
difference across all pairs.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    crc32,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from fleetpulse.cluster import checkpoint
from fleetpulse.llm.batches import map_batches, with_arrow_columns
from fleetpulse.llm.calibration import PlattScaler
from fleetpulse.llm.columns import let, text_or_empty

NUM_FOLDS = 3
COMPRESSION_LEVEL = 3

# Compress in fixed-size windows. Otherwise, back-references within a long text would outweigh the dictionary.
WINDOW_BYTES = 1024

# Smoothing for short texts: at this length, the size difference and the class prior each get half the weight.
SHORT_TEXT_BYTES = 128


@dataclass
class DictionaryPair:
    """Compression dictionaries for bad and good text. Calibration corrects the bias towards the larger dictionary."""

    bad: bytes
    good: bytes

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        dictionaries = map(zstandard.ZstdCompressionDict, (self.bad, self.good))
        return [
            zstandard.ZstdCompressor(COMPRESSION_LEVEL, dictionary, write_dict_id=False)
            for dictionary in dictionaries
        ]

    def saving(self, text: bytes) -> int:
        """Return the bytes saved by compressing the full text with the good dictionary instead of the bad one."""
        bad_compressor, good_compressor = self._compressors
        windows = (
            text[start : start + WINDOW_BYTES]
            for start in range(0, len(text), WINDOW_BYTES)
        )
        return sum(
            len(bad_compressor.compress(window)) - len(good_compressor.compress(window))
            for window in windows
        )


@dataclass(frozen=True)
class QualityModel:
    """One dictionary pair per fold, and the calibration curve that maps byte savings to probabilities."""

    pairs: list[DictionaryPair]
    curve: PlattScaler

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability that each text is good."""
        savings = np.mean(
            [[pair.saving(text) for text in texts] for pair in self.pairs], axis=0
        )
        lengths = np.array([len(text) for text in texts])
        return self.curve.probability(_calibration_features(savings, lengths)) * [
            bool(text.strip()) for text in texts
        ]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    documents_per_label: int = 6000,
    windows_per_label: int = 6000,
    dictionary_bytes: int = 2**18,
) -> QualityModel:
    """Train on the ``docs`` whose ``doc_id`` has a ``quality`` of 1 (good) or 0 (bad) in ``labels``.

    Samples the first ``documents_per_label`` ids per label in hash order and deduplicates their texts. At most
    ``windows_per_label`` windows per label are collected to the driver to train the dictionaries. Other labels, null
    ids and empty texts are ignored. If a label has no texts, the model scores every text at roughly the proportion of
    good examples.
    """
    sample = checkpoint(_sample_labelled_docs(docs, labels, documents_per_label))
    windows = [
        _sample_windows(sample.where(col("quality") == label), windows_per_label)
        for label in (0, 1)
    ]
    bad_dictionaries, good_dictionaries = (
        [
            _train_dictionary(
                [row.window for row in rows if row.fold != fold], dictionary_bytes
            )
            for fold in range(NUM_FOLDS)
        ]
        for rows in windows
    )
    pairs = list(map(DictionaryPair, bad_dictionaries, good_dictionaries))

    def compute_out_of_fold_savings(
        texts: pa.Array, quality: pa.Array, folds: pa.Array
    ) -> list:
        texts = texts.to_pylist()
        savings = [
            pairs[fold].saving(text) for text, fold in zip(texts, folds.to_pylist())
        ]
        return [savings, [len(text) for text in texts], quality]

    savings_df = map_batches(
        sample, compute_out_of_fold_savings, "saving long, length long, quality int"
    )
    savings, lengths, targets = (
        np.array(sorted(savings_df.collect()), np.int64).reshape(-1, 3).T
    )
    return QualityModel(
        pairs, PlattScaler.fit(_calibration_features(savings, lengths), targets == 1)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score``, the probability that the full ``text`` is good.

    Null, empty and blank texts score 0. Rows are scored independently and without a shuffle, regardless of length or
    duplication. An existing ``quality_score`` column is replaced, and empty input gives an empty result.
    """
    text = text_or_empty().cast("binary")
    return with_arrow_columns(
        docs,
        lambda texts: [model.scores(texts.to_pylist())],
        text,
        "quality_score double",
    )


def keep_good_documents(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Filter ``docs`` to the rows that score at least ``min_score``, leaving all columns unchanged."""
    scored = score_quality(docs.select("text", struct("*").alias("row")), model)
    return scored.where(col("quality_score") >= min_score).select("row.*")


def _calibration_features(savings: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    smoothed_lengths = lengths + SHORT_TEXT_BYTES
    return np.column_stack(
        [100 * savings / smoothed_lengths, SHORT_TEXT_BYTES / smoothed_lengths]
    )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, documents_per_label: int
) -> DataFrame:
    matched_labels = labels.select("doc_id", "quality").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    bad_labels, good_labels = (
        matched_labels.where(col("quality") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(documents_per_label)
        for label in (0, 1)
    )
    return (
        docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
        .join(broadcast(bad_labels.union(good_labels)), "doc_id")
        .where(length("text") > 0)
        .groupBy("doc_id", "quality")
        .agg(F.min("text").alias("text"))
        .select("text", "quality", pmod(xxhash64("text"), lit(NUM_FOLDS)).alias("fold"))
        .distinct()
    )


def _sample_windows(sample: DataFrame, limit: int) -> list:
    """Collect up to ``limit`` windows round-robin across texts, starting each text at a hash-based offset."""
    num_windows = ceil(length("text") / WINDOW_BYTES)
    starts = sequence(lit(1), length("text"), lit(WINDOW_BYTES))
    windows = let(
        col("text"),
        lambda text: transform(
            starts, lambda start: substring(text, start, WINDOW_BYTES)
        ),
    )
    return (
        sample.select(
            "fold",
            num_windows.alias("windows"),
            crc32("text").alias("shift"),
            posexplode(windows),
        )
        .orderBy((col("pos") + col("shift")) % col("windows"), xxhash64("col"), "fold")
        .limit(limit)
        .select("fold", col("col").alias("window"))
        .collect()
    )


def _train_dictionary(windows: list[bytes], max_bytes: int) -> bytes:
    size = min(max_bytes, sum(map(len, windows)))
    try:
        return zstandard.train_dictionary(
            size, windows, k=200, d=8, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little text to train on, so fall back to using the raw text as the dictionary.
        return b"".join(windows)[:size]
