"""Near-duplicate detection on 64-bit SimHash fingerprints, using meet-in-the-middle ball hashing.

Two fingerprints within Hamming distance r share a variant within ceil(r / 2) bits of both. Each distinct fingerprint
therefore emits every variant in that Hamming ball, and fingerprints that collide on a variant are linked.

A ball of radius 2 has 2,081 variants, too many to emit one row each. Instead, a variant's shuffle key (its *cell*) is
the XOR of its bit slices. That key is linear, so all of a fingerprint's variants in one cell are shuffled as a single
row and expanded afterwards. It also avoids the skew that a prefix key would cause for dense near-duplicate groups.
"""

import math
from collections import defaultdict
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    min_by,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from fleetpulse.cluster import checkpoint
from fleetpulse.llm.batches import with_arrow_columns
from fleetpulse.llm.columns import text_or_empty
from fleetpulse.llm.components import connected_components

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42
MAX_HAMMING_DISTANCE = 6

_HASHES_PER_BLOCK = 2**16 - 1
_ROWS_PER_TASK = 2**22


def with_fingerprints(docs: DataFrame, *, shingle_words: int = 4) -> DataFrame:
    """Add the SimHash ``fingerprint`` of each full ``text``: the bits set in more than half of its shingle hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than ``shingle_words``
    words is a single shingle. Null texts and texts without words have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list:
        return [[_compute_simhash(text, shingle_words) for text in texts.to_pylist()]]

    return with_arrow_columns(
        docs, compute_fingerprints, text_or_empty().cast("binary"), "fingerprint long"
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, *, max_distance: int = 4, variants_per_cell: int = 2**20
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    Any two fingerprints within that distance are connected directly or through shorter edges, so a dense group does
    not produce all of its pairs. ``variants_per_cell`` controls task memory use and does not affect the result.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(
            f"max_distance must lie between 0 and {MAX_HAMMING_DISTANCE}, not {max_distance}"
        )
    bit_flips = [
        bits
        for count in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(FINGERPRINT_BITS), count)
    ]
    num_fingerprints = fingerprints.count()
    cell_bits = math.ceil(
        math.log2(max(num_fingerprints * len(bit_flips) / variants_per_cell, 8))
    )
    grouped_masks = defaultdict(list)
    for bits in bit_flips:
        grouped_masks[
            reduce(int.__xor__, (1 << bit % cell_bits for bit in bits), 0)
        ].append(sum(1 << bit for bit in bits))
    masks_by_delta = {
        delta: np.array(masks, np.uint64) for delta, masks in grouped_masks.items()
    }

    def find_cell_edges(cell: pa.Table) -> pa.Table:
        cell_fingerprints = cell["fingerprint"].to_numpy().view(np.uint64)
        cell_deltas = cell["move"].to_numpy()
        a, b = _build_edges(
            *_find_variant_collisions(cell_fingerprints, cell_deltas, masks_by_delta),
            max_distance,
        )
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    # Each fingerprint explodes into dozens to hundreds of rows, so size the partitions by output row count.
    return (
        fingerprints.repartition(
            num_fingerprints * len(masks_by_delta) // _ROWS_PER_TASK + 2, "fingerprint"
        )
        .select(
            "fingerprint",
            explode(lit(list(masks_by_delta)).cast("array<long>")).alias("move"),
        )
        .withColumn(
            "cell", _cell_id(col("fingerprint"), cell_bits).bitwiseXOR(col("move"))
        )
        .groupBy("cell")
        .applyInArrow(find_cell_edges, "a long, b long")
    )


def find_near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are linked if they differ in at most ``max_distance`` bits, and are deduplicated before variants are
    generated. Texts without words form one group. Duplicate rows are preserved. A null id is assigned to a group but
    is never used as its ``component_id``, so that is null if all ids in the group are null. Other columns are ignored.
    """
    doc_fingerprints = _checkpoint_fingerprints(docs, shingle_words)
    groups = _cluster_fingerprints(doc_fingerprints, max_distance)
    return doc_fingerprints.join(groups, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest ``doc_id`` per ``find_near_duplicate_groups`` group.

    Ties between rows with that id are broken by a hash of the row. All columns are returned unchanged.
    """

    def build_join_key(text_hash: Column) -> Column:
        # A single non-null string key lets the row deduplication and the join share one shuffle.
        return concat_ws(":", "doc_id", text_hash).alias("key")

    doc_fingerprints = _checkpoint_fingerprints(docs, shingle_words)
    canonical_keys = (
        doc_fingerprints.join(
            _cluster_fingerprints(doc_fingerprints, max_distance), "fingerprint"
        )
        .where(col("doc_id").eqNullSafe(col("component_id")))
        .groupBy("leader", "doc_id")
        .agg(build_join_key(F.min("text_hash")))
    )
    keyed_docs = docs.select(build_join_key(xxhash64("text")), struct("*").alias("row"))
    deduplicated = keyed_docs.groupBy("key").agg(
        min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    )
    return deduplicated.join(canonical_keys, "key", "left_semi").select("row.*")


def _checkpoint_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprinted = with_fingerprints(
        docs.select("doc_id", "text"), shingle_words=shingle_words
    )
    return checkpoint(
        fingerprinted.select(
            "doc_id", "fingerprint", xxhash64("text").alias("text_hash")
        )
    )


def _cluster_fingerprints(doc_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to its group's representative fingerprint (``leader``) and ``component_id``."""
    distinct_fingerprints = checkpoint(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        find_near_duplicate_pairs(distinct_fingerprints, max_distance=max_distance)
    )
    clustered = checkpoint(
        distinct_fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ).withColumn("leader", coalesce("leader", "fingerprint"))
    )
    component_ids = checkpoint(
        clustered.groupBy("leader").agg(F.min("first_id").alias("component_id"))
    )
    return clustered.join(component_ids, "leader").select(
        "fingerprint", "leader", "component_id"
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BLOCK):
        bits = np.unpackbits(
            hashes[start : start + _HASHES_PER_BLOCK].view(np.uint8), bitorder="little"
        )
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def _cell_id(fingerprint: Column, cell_bits: int) -> Column:
    slices = (
        shiftrightunsigned(fingerprint, shift)
        for shift in range(0, FINGERPRINT_BITS, cell_bits)
    )
    return reduce(lambda acc, x: acc.bitwiseXOR(x), slices).bitwiseAND(
        (1 << cell_bits) - 1
    )


def _find_variant_collisions(
    fingerprints: np.ndarray,
    cell_deltas: np.ndarray,
    masks_by_delta: dict[int, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Expand a cell's variants and return those that occur more than once, with their source fingerprints."""
    groups = [
        (fingerprints[cell_deltas == delta], masks_by_delta[delta])
        for delta in np.unique(cell_deltas).tolist()
    ]
    variants = np.concatenate(
        [
            (group_fingerprints[:, None] ^ masks).ravel()
            for group_fingerprints, masks in groups
        ]
    )
    sources = np.concatenate(
        [
            np.repeat(group_fingerprints, len(masks))
            for group_fingerprints, masks in groups
        ]
    )
    order = np.argsort(variants)
    sorted_variants = variants[order]
    is_duplicate = sorted_variants[1:] == sorted_variants[:-1]
    collision_indices = order[
        np.append(is_duplicate, False) | np.insert(is_duplicate, 0, False)
    ]
    return variants[collision_indices], sources[collision_indices]


def _build_edges(
    variants: np.ndarray, sources: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Link each variant's source fingerprints to its hub: the source nearest the variant, or the smallest on a tie.

    A pair collides on several variants but is emitted only at its canonical midpoint, where the smaller fingerprint
    has flipped the lower half of the differing bits. If a third fingerprint is the hub there, it is nearer to both, or
    equally near and smaller, so by induction the pair is connected through it.
    """
    order = np.lexsort((sources, np.bitwise_count(sources ^ variants), variants))
    variants = variants[order]
    sources = sources[order]
    hubs = sources[np.searchsorted(variants, variants)]
    hub_flips = hubs ^ variants
    source_flips = sources ^ variants
    distance = np.bitwise_count(hubs ^ sources)
    is_canonical_midpoint = (np.bitwise_count(hub_flips) == distance // 2) & (
        hub_flips < (source_flips & -source_flips)
    )
    is_edge = (hubs < sources) & is_canonical_midpoint & (distance <= max_distance)
    return hubs[is_edge], sources[is_edge]
