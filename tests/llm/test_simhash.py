"""Test SimHash fingerprints and near-duplicate groups against brute force."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from fleetpulse.llm import queries, simhash
from fleetpulse.llm.components import connected_components
from tests.llm.corpus import EDGE_CASE_TEXTS, write_corpus
from tests.support import collect_by_key, frame, values


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def groups(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def test_matches_brute_force_on_sample_corpus_and_edge_cases(
    spark, documents, tmp_path
):
    rows = documents + [
        {"doc_id": -n, "text": text}
        for n, text in enumerate([*EDGE_CASE_TEXTS, "a b " * 70_000], 1)
    ]
    fingerprints = {row["doc_id"]: reference_fingerprint(row["text"]) for row in rows}
    components = groups(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if distance(fingerprints[a], fingerprints[b]) <= 4
        ],
    )
    assert any(
        len({fingerprints[doc_id] for doc_id in component}) > 1
        for component in components.values()
    )
    actual_df = queries.near_duplicates(spark, write_corpus(tmp_path, documents=rows))
    assert collect_by_key(actual_df, "doc_id", "fingerprint", "component_id") == {
        doc_id: (f"{fingerprints[doc_id]:016x}", min(components[doc_id]))
        for doc_id in fingerprints
    }


@pytest.mark.parametrize(
    ("max_distance", "variants_per_cell"),
    [(0, 100), (1, 100), (3, 2**20), (4, 2**20), (4, 500)],
)
def test_edges_yield_same_components_as_all_pairs_comparison(
    spark, max_distance, variants_per_cell
):
    rng = random.Random(max_distance)
    fingerprints = [
        0,
        2**64 - 1,
        *(rng.getrandbits(64) for _ in range(30)),
        *(rng.getrandbits(13) for _ in range(40)),
    ]
    while len(fingerprints) < 700:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    signed_fingerprints = {(value + 2**63) % 2**64 - 2**63 for value in fingerprints}
    fingerprints_df = frame(
        "fingerprint BIGINT", [(value,) for value in signed_fingerprints]
    )
    edges = values(
        simhash.find_near_duplicate_pairs(
            fingerprints_df,
            max_distance=max_distance,
            variants_per_cell=variants_per_cell,
        )
    )
    assert len(set(map(frozenset, edges))) == len(edges) and all(
        0 < distance(*edge) <= max_distance for edge in edges
    )
    close_pairs = [
        pair
        for pair in combinations(signed_fingerprints, 2)
        if distance(*pair) <= max_distance
    ]
    assert groups(signed_fingerprints, edges) == groups(
        signed_fingerprints, close_pairs
    )


def test_dense_cluster_produces_few_edges(spark):
    hamming_ball = [
        sum(1 << bit for bit in bits)
        for count in range(3)
        for bits in combinations(range(40), count)
    ]
    edges = values(
        simhash.find_near_duplicate_pairs(
            frame("fingerprint BIGINT", [(value,) for value in hamming_ball])
        )
    )
    assert len(groups(hamming_ball, edges)[0]) == len(hamming_ball) and len(
        edges
    ) < 4 * len(hamming_ball)


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1500)]
        + [(-5, -5), (-1, -2), (-2, -1)]
    )
    component_ids = collect_by_key(
        connected_components(frame("a BIGINT, b BIGINT", edges)), "node", "leader"
    )
    assert len(set(component_ids.values())) == 4
    assert groups(component_ids, component_ids.items()) == groups(
        {node for edge in edges for node in edge}, edges
    )


def test_deduplication_keeps_one_row_per_group_with_null_and_duplicate_ids(
    spark, documents
):
    long_text, other_text = sorted(
        (doc["text"] for doc in documents), key=lambda text: len(set(text.split()))
    )[-3::2]
    rows = [
        (5, long_text),
        (3, f"{long_text} appendix"),
        (3, f"{long_text} appendix"),
        (None, long_text),
        (3, other_text),
        (None, "no id"),
        (None, "NO ID"),
        (None, "nor here"),
        (8, None),
        (9, " "),
    ]
    docs_df = frame("doc_id BIGINT, text STRING", rows).selectExpr(
        "*", "'mine' AS fingerprint", "map(1, 2) AS key"
    )
    actual = values(
        simhash.find_near_duplicate_groups(docs_df).orderBy("doc_id", "component_id"),
        "doc_id",
        "component_id",
    )
    assert actual == [
        *[(None, None)] * 3,
        (None, 3),
        *[(3, 3)] * 3,
        (5, 3),
        (8, 8),
        (9, 8),
    ]
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [
        (3, f"{long_text} appendix".lower()),
        (3, other_text.lower()),
        (None, "no id"),
        (None, "nor here"),
        (8, None),
    ]
    assert Counter(
        values(deduplicated_df.where("fingerprint = 'mine'"), "doc_id", "lower(text)")
    ) == Counter(expected)
