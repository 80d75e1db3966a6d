"""Language identification by lowest cross-entropy, with one Kneser-Ney character model per language.

Text is normalised by lower-casing letters and collapsing each run of digits, punctuation and whitespace to one space,
so that lists, tables and all-caps text are classified by their words alone.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    length,
    lit,
    map_from_arrays,
    pmod,
    struct,
    xxhash64,
)

from fleetpulse.cluster import checkpoint
from fleetpulse.llm.batches import map_batches, with_arrow_columns
from fleetpulse.llm.calibration import PlattScaler
from fleetpulse.llm.columns import text_or_empty
from fleetpulse.llm.kneser_ney import KneserNeyModel, hash_ngrams, compute_surprisals
from fleetpulse.llm.strings import lengths_to_offsets, unflatten_bytes, flatten_bytes

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

# Hold out one in CALIBRATION_STRIDE sampled texts, and calibrate the score on at most CALIBRATION_TEXTS of them.
CALIBRATION_STRIDE, CALIBRATION_TEXTS = 5, 5000

# One unusual word can make a short text look foreign, so excess entropy is down-weighted, by half at this length.
SHORT_TEXT_CHARACTERS = 100

_SPACE_CODE_POINT = ord(" ")
_BLOCK_CHARACTERS = 2**19


@dataclass(frozen=True)
class NgramExtractor:
    """Extracts n-grams of ``order`` characters after normalising each code point with the ``folding`` table."""

    order: int
    folding: np.ndarray

    def blocks(
        self, texts: list[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield, per block of characters, the distinct n-grams and each character's n-gram index and text index."""
        padding = self.order - 1
        joined = "".join(f"{' ' * padding}{text} " for text in texts)
        code_points = self.folding[np.frombuffer(joined.encode("utf-32-le"), "<u4")]
        text_offsets = lengths_to_offsets([len(text) + self.order for text in texts])[
            :-1
        ]
        is_letter = code_points != _SPACE_CODE_POINT
        is_target = is_letter | np.roll(is_letter, 1)
        keep_mask = is_target.copy()
        keep_mask[text_offsets[:, None] + np.arange(padding)] = True
        text_indices = np.repeat(
            np.arange(len(texts), dtype=np.int32),
            np.diff(text_offsets, append=len(code_points)),
        )
        code_points = code_points[keep_mask]
        is_target = is_target[keep_mask]
        text_indices = text_indices[keep_mask]
        for start in range(padding, len(code_points), _BLOCK_CHARACTERS):
            block = slice(start, start + _BLOCK_CHARACTERS)
            ngrams = sliding_window_view(
                code_points[start - padding : block.stop], self.order
            )
            target_positions = np.flatnonzero(is_target[block])
            encoded = pa.array(
                hash_ngrams(ngrams)[target_positions]
            ).dictionary_encode()
            ngram_indices = encoded.indices.to_numpy()
            distinct_positions = np.empty(len(encoded.dictionary), np.int64)
            distinct_positions[ngram_indices] = target_positions
            yield ngrams[distinct_positions], ngram_indices.astype(
                np.int64
            ), text_indices[block][target_positions]


@dataclass(frozen=True)
class CharacterModels:
    """One character model per language, keyed by language name in ascending order."""

    reader: NgramExtractor
    by_language: dict[str, KneserNeyModel]

    def cross_entropies(self, texts: list[str]) -> np.ndarray:
        """Return cross-entropies in bits per character, with one row per text and one column per language."""
        total_bits = np.zeros((len(texts), len(self.by_language)))
        char_counts = np.zeros(len(texts))
        for ngrams, ngram_indices, text_indices in self.reader.blocks(texts):
            offsets = np.searchsorted(
                text_indices, np.arange(len(texts) + 1, dtype=text_indices.dtype)
            )
            texts_in_block = np.flatnonzero(np.diff(offsets))
            char_counts += np.diff(offsets)
            for language_index, surprisals in enumerate(
                compute_surprisals(self.by_language.values(), ngrams)
            ):
                total_bits[texts_in_block, language_index] += np.add.reduceat(
                    surprisals[ngram_indices], offsets[texts_in_block]
                )
        return total_bits / np.maximum(char_counts, 1)[:, None]


@dataclass(frozen=True)
class LanguageModel:
    """The character models, their baseline cross-entropies, and a Platt scaler from excess entropy to probability."""

    models: CharacterModels
    usual_entropies: np.ndarray
    curve: PlattScaler

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language of each text and the calibrated probability that it is correct."""
        if not self.models.by_language:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        lengths = np.array([len(text) for text in texts])
        best_indices, excess_entropy = _compute_excess_entropy(
            self.models.cross_entropies(texts), self.usual_entropies, lengths
        )
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts], bool)
        languages = np.array(list(self.models.by_language), object)
        return np.where(
            has_letter, languages[best_indices], UNDETERMINED
        ), has_letter * self.curve.probability(excess_entropy)


def train_language_model(
    docs_df: DataFrame,
    *,
    order: int = 4,
    documents_per_language: int = 4000,
    max_grams: int = 1_000_000,
) -> LanguageModel:
    """Train on the documents that have a non-null ``lang`` and at least one letter in ``text``.

    About ``documents_per_language`` full texts per language are sampled by text hash and deduplicated. Only the
    ``max_grams`` most frequent n-grams are kept, which bounds the model size. The score is calibrated on held-out
    texts in three variants: unchanged, scored without their true language, and reversed. As a result it is low both
    for unknown languages and for gibberish.
    """
    extractor = NgramExtractor(order, _build_case_folding_table())
    sample_df = checkpoint(_sample_labelled_docs(docs_df, documents_per_language))
    models = _train_character_models(
        sample_df.where(~col("calibrates")), extractor, max_grams
    )
    if not models.by_language:
        return LanguageModel(models, np.zeros(0), PlattScaler(np.zeros(2)))
    holdout_df = sample_df.where("calibrates")
    return _calibrate_model(models, sample_df if holdout_df.isEmpty() else holdout_df)


def identify_language(
    docs_df: DataFrame, model: LanguageModel, *, min_score: float = 0.01
) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_rejected`` columns, computed from the full ``text``.

    A text that is null or has no letters gets ``und`` with a score of 0, as does every text if the model is empty.
    Ties go to the first language by name. A text scoring below ``min_score`` is rejected but keeps its prediction; the
    default threshold accepts texts with long quotations in another language. Rows are processed independently, without
    truncation, deduplication or a shuffle. Existing columns with the output names are replaced, and empty input gives
    an empty result.
    """

    def predict_batch(texts: pa.Array) -> list:
        languages, scores = model.predict(texts.to_pylist())
        return [languages, scores, (scores < min_score) | (scores == 0)]

    output_schema = "lang_pred string, lang_score double, lang_rejected boolean"
    return with_arrow_columns(docs_df, predict_batch, text_or_empty(), output_schema)


def keep_known_languages(
    docs_df: DataFrame, model: LanguageModel, **options: float
) -> DataFrame:
    """Filter out the rows that ``identify_language`` rejects, leaving all input columns unchanged."""
    scored_df = identify_language(
        docs_df.select("text", struct("*").alias("row")), model, **options
    )
    return scored_df.where(~col("lang_rejected")).select("row.*")


@cache
def _build_case_folding_table() -> np.ndarray:
    """Build a lookup table that maps letters and combining marks to lower case and all other code points to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.array(
        [
            (
                ord(c.lower()[0])
                if unicodedata.category(c)[0] in "LM"
                else _SPACE_CODE_POINT
            )
            for c in characters
        ],
        "<u4",
    )


def _sample_labelled_docs(docs_df: DataFrame, documents_per_language: int) -> DataFrame:
    labelled_df = docs_df.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    ).where("lang IS NOT NULL")
    doc_counts = dict(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    doc_count = map_from_arrays(
        lit(list(doc_counts)).cast("array<string>"), lit(list(doc_counts.values()))
    )[col("lang")]
    is_sampled = (pmod(_sampling_hash(0), doc_count) < documents_per_language) & col(
        "text"
    ).rlike(r"\p{L}")
    # Skip the holdout for languages with very few texts, which need all of them for training.
    is_holdout = (pmod(_sampling_hash(1), lit(CALIBRATION_STRIDE)) == 0) & (
        doc_count >= 2 * CALIBRATION_STRIDE
    )
    return labelled_df.where(is_sampled).distinct().withColumn("calibrates", is_holdout)


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "text")


def _train_character_models(
    sample_df: DataFrame, extractor: NgramExtractor, max_grams: int
) -> CharacterModels:
    def count_ngrams(languages: pa.Array, texts: pa.Array) -> list:
        ngram_languages, ngrams, counts = [], [], []
        for language in languages.unique().to_pylist():
            language_texts = texts.filter(pc.equal(languages, language)).to_pylist()
            for distinct_ngrams, ngram_indices, _ in extractor.blocks(language_texts):
                ngram_languages += [language] * len(distinct_ngrams)
                ngrams.append(distinct_ngrams)
                counts.append(np.bincount(ngram_indices))
        ngrams = np.concatenate(ngrams)
        return [
            ngram_languages,
            unflatten_bytes(
                ngrams.ravel(), np.arange(len(ngrams) + 1) * 4 * extractor.order
            ),
            np.concatenate(counts),
        ]

    top_ngrams = (
        map_batches(
            sample_df.select("lang", "text"),
            count_ngrams,
            "lang string, gram binary, tally long",
        )
        .groupBy("lang", "gram")
        .agg(F.sum("tally").alias("tally"))
        .orderBy(desc("tally"), "lang", "gram")
        .limit(max_grams)
        .toArrow()
    )
    models_by_language = {}
    for language in sorted(top_ngrams["lang"].unique().to_pylist()):
        language_table = top_ngrams.filter(pc.equal(top_ngrams["lang"], language))
        ngrams = (
            flatten_bytes(language_table["gram"].combine_chunks())[0]
            .view("<u4")
            .reshape(-1, extractor.order)
        )
        models_by_language[language] = KneserNeyModel.fit(
            ngrams, language_table["tally"].to_numpy()
        )
    return CharacterModels(extractor, models_by_language)


def _calibrate_model(models: CharacterModels, holdout_df: DataFrame) -> LanguageModel:
    def compute_entropies(texts: pa.Array) -> list:
        texts = texts.to_pylist()
        return [
            list(models.cross_entropies(variant))
            for variant in (texts, [text[::-1] for text in texts])
        ]

    rows = (
        with_arrow_columns(
            holdout_df,
            compute_entropies,
            col("text"),
            "forwards array<double>, backwards array<double>",
        )
        .select(
            "lang",
            "forwards",
            "backwards",
            length("text").alias("length"),
            _sampling_hash(2).alias("draw"),
        )
        .orderBy("draw", "lang")
        .limit(CALIBRATION_TEXTS)
        .collect()
    )
    entropies = np.array([row.forwards for row in rows])
    reversed_entropies = np.array([row.backwards for row in rows])
    is_true_language = np.array(
        [[row.lang == language for language in models.by_language] for row in rows]
    )
    default_baseline = np.median(entropies.min(axis=1))
    baselines = np.array(
        [
            np.median(column[mask]) if mask.any() else default_baseline
            for column, mask in zip(entropies.T, is_true_language.T)
        ]
    )
    lengths = np.array([row.length for row in rows])
    best_indices, excess_entropy = _compute_excess_entropy(
        entropies, baselines, lengths
    )
    negative_sets = (
        [reversed_entropies, np.where(is_true_language, np.inf, entropies)]
        if len(baselines) > 1
        else [reversed_entropies]
    )
    excess_entropy = np.concatenate(
        [
            excess_entropy,
            *(
                _compute_excess_entropy(negatives, baselines, lengths)[1]
                for negatives in negative_sets
            ),
        ]
    )
    is_correct = np.concatenate(
        [
            is_true_language[np.arange(len(rows)), best_indices],
            np.zeros(len(excess_entropy) - len(rows), bool),
        ]
    )
    return LanguageModel(models, baselines, PlattScaler.fit(excess_entropy, is_correct))


def _compute_excess_entropy(
    entropies: np.ndarray, baselines: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's best language index and its length-weighted bits per character above that language's baseline."""
    best_indices = entropies.argmin(axis=1)
    excess_entropy = entropies.min(axis=1) - baselines[best_indices]
    return (
        best_indices,
        (excess_entropy * lengths / (lengths + SHORT_TEXT_CHARACTERS))[:, None],
    )
