"""Sequence packing by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

A document of 2,500 tokens becomes sequences of 2,048, 256, 128, 64 and 4 tokens. Sequences of the same length form a
bucket, from which batches are sampled without padding or cross-document attention.
"""

import re
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_count,
    coalesce,
    col,
    concat,
    crc32,
    floor,
    inline,
    lit,
    pmod,
    row_number,
    shiftleft,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from tokenizers import Encoding, Tokenizer

from fleetpulse.llm.batches import with_arrow_columns
from fleetpulse.llm.columns import ID_BYTES, ID_TYPE, token_count, let, text_or_empty
from fleetpulse.llm.strings import (
    WordCache,
    lengths_to_offsets,
    unflatten_bytes,
    concat_segments,
    split_words,
)

# Sequence ids are assigned independently within each shard, so that no task ever holds a whole bucket.
SHARDS_PER_BUCKET = 2**16

_BUCKET_SHIFT = 56
_WORDS_PER_CALL = 128
_NON_LATIN_1_PATTERN = re.compile(r"[^!-~¡-ÿ ]")


def tokenize(
    docs: DataFrame, tokenizer_path: str, *, by_word: bool = False
) -> DataFrame:
    """Tokenize ``text`` into a binary ``ids`` column using any Hugging Face ``tokenizers`` file.

    Null text is treated as empty. ``by_word`` encodes each distinct word once, which is several times faster. It
    produces the same ids for tokenizers that discard whitespace, and must not be used with others.
    """
    encoder = _LibraryEncoder(tokenizer_path)
    return with_arrow_columns(
        docs,
        encoder.by_word if by_word else encoder.by_text,
        text_or_empty(),
        "ids binary",
    )


def pack_sequences(
    tokenized_docs: DataFrame, *, max_length: int = 2048, end_id: int | None = None
) -> DataFrame:
    """Append ``end_id``, if given, to each document's binary ``ids`` and split them into power-of-two-length sequences.

    Returns one row per sequence: ``doc_id``, ``start`` (token offset in the document), ``length``, ``bucket`` (log2 of
    the length), ``ids``, their checksum ``ids_crc32``, ``doc_tokens`` and a unique ``sequence_id``. That id sorts by
    bucket, then in a deterministic pseudo-random order, and is independent of partitioning.

    Null ids are treated as empty, so such a document yields only ``end_id``, or no rows if that is unset. Duplicate
    rows and rows with a null ``doc_id`` are packed normally, very long documents just yield more sequences, extra
    columns are ignored, and empty input produces an empty result.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    end_bytes = b"" if end_id is None else end_id.to_bytes(ID_BYTES, "little")
    docs = tokenized_docs.select(
        "doc_id", concat(coalesce("ids", lit(b"")), lit(end_bytes)).alias("all_ids")
    )
    chunks = docs.select(
        "doc_id",
        token_count("all_ids").alias("doc_tokens"),
        inline(let(col("all_ids"), lambda ids: _split_into_chunks(ids, max_length))),
    ).withColumns(
        {
            "bucket": bit_count(col("length") - 1),
            "ids_crc32": crc32("ids"),
            "shard": pmod(xxhash64("doc_id", "start"), lit(SHARDS_PER_BUCKET)),
        }
    )
    shard_window = Window.partitionBy("bucket", "shard").orderBy(
        xxhash64("start", "doc_id"), "doc_id", "start", "doc_tokens", "ids_crc32"
    )
    index_in_bucket = (
        row_number().over(shard_window).cast("long") - 1
    ) * SHARDS_PER_BUCKET + col("shard")
    sequence_id = shiftleft(col("bucket").cast("long"), _BUCKET_SHIFT) + index_in_bucket
    return chunks.select(
        "doc_id",
        "start",
        "length",
        "bucket",
        "ids",
        "ids_crc32",
        "doc_tokens",
        sequence_id.alias("sequence_id"),
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write the output of ``pack_sequences`` to a new Parquet directory, partitioned by ``length``."""
    sequences.write.partitionBy("length").parquet(path)


def _split_into_chunks(ids: Column, max_length: int) -> Column:
    """Split ``ids`` into ``max_length`` chunks, then one chunk per set bit of the remainder, longest first."""
    num_tokens = token_count(ids)
    full_lengths = array_repeat(
        lit(max_length).cast("long"), floor(num_tokens / max_length).cast("int")
    )
    shorter_lengths = lit(
        [1 << bit for bit in reversed(range(max_length.bit_length() - 1))]
    ).cast("array<long>")

    def build_chunk(length: Column, index: Column) -> Column:
        start = when(length == max_length, length * index).otherwise(
            num_tokens - num_tokens % (2 * length)
        )
        chunk_ids = substring(
            ids, (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")
        )
        return struct(
            start.alias("start"), length.alias("length"), chunk_ids.alias("ids")
        )

    return transform(
        concat(
            full_lengths,
            F.filter(shorter_lengths, lambda length: num_tokens.bitwiseAND(length) > 0),
        ),
        build_chunk,
    )


class _LibraryEncoder:
    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.memo = WordCache()

    def by_text(self, texts: pa.Array) -> list[list[bytes]]:
        encodings = (
            self.tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return [[np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]]

    def by_word(self, texts: pa.Array) -> list[pa.Array]:
        words, doc_indices = split_words(texts)
        doc_offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
        return [
            concat_segments(self.memo.lookup(words, self._encode_words), doc_offsets)
        ]

    def _encode_words(self, words: list[str]) -> pa.Array:
        ids, token_counts = [], []
        for batch in batched(words, _WORDS_PER_CALL):
            encoding, word_indices = self._encode_together(batch)
            ids += encoding.ids
            token_counts += np.bincount(word_indices, minlength=len(batch)).tolist()
        return unflatten_bytes(
            np.array(ids, ID_TYPE), lengths_to_offsets(token_counts) * ID_BYTES
        )

    def _encode_together(self, words: tuple[str, ...]) -> tuple[Encoding, np.ndarray]:
        """Encode ``words`` in one call, returning the encoding and the word index of each token.

        A joined string encodes faster than a list of words, but its offsets can be misaligned when Unicode
        normalisation composes characters, so it is only used for printable Latin-1 text.
        """
        text = " ".join(words)
        if _NON_LATIN_1_PATTERN.search(text):
            encoding = self.tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            return encoding, np.array(encoding.word_ids, np.int64)
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        word_ends = np.cumsum([len(word) + 1 for word in words])
        return encoding, np.searchsorted(
            word_ends, [end for _, end in encoding.offsets]
        )
