import random

import numpy as np
import pytest
import xxhash

from docflock.llm import simhash
from docflock.llm.components import connected_components
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, make_random_text


def compute_reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def near_groups(fingerprints, radius=4):
    pairs = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    )
    return find_connected_components(fingerprints, pairs)


def brute_force(rows):
    fingerprints = [compute_reference_fingerprint(text) for _, text in rows]
    groups = near_groups(fingerprints)
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        member_ids = [
            row[0]
            for row, other in zip(rows, fingerprints)
            if other in groups[fingerprint]
        ]
        yield doc_id, fingerprint, min(
            (n for n in member_ids if n is not None), default=None
        )


@pytest.fixture(scope="module")
def rows():
    """Return a chain of near-duplicates with dissimilar endpoints, plus duplicates and unrelated texts."""
    words = make_random_text(1500, "chain").split()
    chain_rows = []
    for step in range(25):
        words[step * 50] = f"edit{step}"
        chain_rows.append((100 - step, " ".join(words)))
    short_rows = [
        (1, "One\tTWO three"),
        (2, "one two\x0bthree "),
        (3, "École"),
        (4, "école"),
    ]
    return (
        chain_rows
        + short_rows
        + [(n, make_random_text(40, n)) for n in range(10, 30)]
        + make_edge_case_rows()
    )


def test_groups_match_brute_force(spark, rows):
    actual = simhash.find_near_duplicate_groups(documents(spark, rows)).collect()
    expected = list(brute_force(rows))
    assert (
        len({row[2] for row in expected[:25]})
        < 5
        < len({row[1] for row in expected[:25]})
    )
    assert_same_rows(
        [
            (n, fingerprint % 2**64, component_id)
            for n, fingerprint, component_id in actual
        ],
        expected,
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark, rows):
    docs = documents(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    component_ids = {
        fingerprint: component_id for _, fingerprint, component_id in brute_force(rows)
    }
    expected = [
        (component_ids[min(group)],)
        for group in set(near_groups(component_ids).values())
    ]
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df.select("doc_id"), expected)


@pytest.mark.parametrize(
    "radius, tile_rows", [(4, 10_000), (4, 300), (4, 30), (0, 30), (7, 20)]
)
def test_tiling_preserves_components_without_emitting_all_pairs(
    spark, radius, tile_rows
):
    rng = random.Random(radius)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    bases = [rng.getrandbits(64) for _ in range(100)] + [0, 2**64 - 1]
    values = {
        flip_random_bits(base, n_bits)
        for base in bases
        for n_bits in (0, radius, radius, radius + 1)
    }
    values |= {flip_random_bits(bases[0], 2) for _ in range(600)}
    fingerprints = np.array(list(values), np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = simhash.link_fingerprints(fingerprints_df, radius, tile_rows).collect()
    assert find_connected_components(fingerprints, edges) == near_groups(
        fingerprints, radius
    )
    assert tile_rows < 300 or len(edges) < 5 * len(fingerprints)


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((500, leaf) for leaf in range(100, 150)), (7, 7)]
    roots_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in (*range(101, 150), 500)
    ]
    assert_same_rows(roots_df, expected)


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []
