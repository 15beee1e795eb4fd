"""Tests for benchmark decontamination. All benchmark items here are synthetic."""

import math
import random
from collections import Counter

import pytest

from docflock.llm import decontamination
from docflock.llm.decontamination import (
    MatchRules,
    drop_contaminated,
    find_contamination,
)
from docflock.operators.sizing import BROADCAST_LIMIT_SETTING
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, make_random_text

LENGTHS = [5, 6, 9, 12, 13, 15, 20, 26, 34, 55, 59, 140, 700]

parametrize_exhaustive = pytest.mark.parametrize("exhaustive", [True, False])


def make_benchmark_df(spark, items):
    return documents(spark, items, "item_id long, text string")


def get_shingles(text):
    words = text.split()
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


@parametrize_exhaustive
def test_finds_copies_at_any_offset_without_false_positives(spark, exhaustive):
    items = [
        (length, make_random_text(length - 1, f"item{length}") + " straße")
        for length in LENGTHS
    ]
    rows, expected = make_edge_case_rows(), []
    for item_id, text in items:
        for offset in (*range(15), 245, 250, 501):
            doc_id = 1000 * item_id + offset
            copy = text.upper().replace(" ", "!! ") if offset % 2 else text
            rows.append(
                (
                    doc_id,
                    f"{make_random_text(offset, doc_id)} {copy}\n{make_random_text(offset % 3, 'after')}",
                )
            )
            expected.append((doc_id, item_id, 1.0, offset))
    rows += [
        rows[-1],
        (None, f"{make_random_text(30_000, 'long')} {items[7][1]}"),
        (1, items[10][1][:200]),
    ]
    expected.append((None, 26, 1.0, 30_000))
    items += [items[0], (None, None), (1, ""), (2, " ".join(items[0][1].split()[:4]))]
    # With a Hamming radius of 0, every copy must contain an exact match for one of its item's windows.
    strict_rules = MatchRules(radius=0, blocks=1, exhaustive=exhaustive)
    matches_df = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items), rules=strict_rules
    )
    assert_same_rows(matches_df, expected)


@parametrize_exhaustive
def test_computes_exact_weighted_similarity_for_edited_copies(spark, exhaustive):
    rng = random.Random(1)
    prompt = make_random_text(12, "prompt")
    items = [(n, f"{prompt} {make_random_text(48, n)}") for n in range(40)]
    item_freq = Counter(shingle for _, text in items for shingle in get_shingles(text))

    def sum_weights(shingles):
        return sum(math.log1p(len(items) / item_freq[shingle]) for shingle in shingles)

    rows = [(-1, f"{prompt} {make_random_text(48, 'clean')}")]
    expected = {}
    for item_id, text in items:
        words, position = text.split(), rng.randrange(60)
        words[position : position + rng.randint(0, 1)] = ["edited"]
        rows.append(
            (
                item_id,
                f"{make_random_text(item_id, 'before')} {' '.join(words)} {make_random_text(9, 'after')}",
            )
        )
        rows.append((-2, " ".join(rng.sample(words, len(words)))))
        expected[item_id] = sum_weights(
            get_shingles(text) & get_shingles(" ".join(words))
        ) / sum_weights(get_shingles(text))

    docs_df = documents(spark, rows)
    rules = MatchRules(exhaustive=exhaustive)
    matches = find_contamination(
        docs_df, make_benchmark_df(spark, items), rules=rules
    ).collect()

    assert len(matches) >= 0.95 * len(items)
    for row in matches:
        assert row.doc_id == row.item_id and row.similarity == pytest.approx(
            expected[row.item_id]
        )


def brute_force(rows, items):
    """Yield the expected matches by scoring every candidate passage of every text from scratch."""
    items_by_id = {
        item_id: (get_shingles(text), len(text.split())) for item_id, text in items
    }
    item_freq = Counter(
        shingle
        for item_shingles, _ in items_by_id.values()
        for shingle in item_shingles
    )

    def sum_weights(shingles):
        return sum(
            math.ceil(2**20 * math.log1p(len(items) / item_freq[shingle]))
            for shingle in shingles
        )

    for doc_id, text in rows:
        words = text.split()
        doc_shingles = [
            tuple(words[start : start + 5]) for start in range(len(words) - 4)
        ]
        for item_id, (item_shingles, length) in items_by_id.items():
            span = length + 3 * (math.floor(length * (1 - 0.8)) + 1) - 4
            starts = [
                start
                for start, shingle in enumerate(doc_shingles)
                if shingle in item_shingles
            ]
            scores = [
                sum_weights(item_shingles.intersection(doc_shingles[n : n + span]))
                / sum_weights(item_shingles)
                for n in starts
            ]
            if max(scores, default=0) >= 0.8:
                yield doc_id, item_id, max(scores), starts[scores.index(max(scores))]


@pytest.mark.parametrize("limit", [2**26, 40_000])
def test_matches_brute_force_for_copies_with_multiple_edits(spark, configure, limit):
    rng = random.Random(5)
    prompt = make_random_text(12, "prompt")
    items = [
        (length, make_random_text(length, f"item{length}"))
        for length in (15, 27, 29, 34, 36, 59, 140)
    ]
    items += [(n, f"{prompt} {make_random_text(20, n)}") for n in range(3)] + [
        (3, f"{make_random_text(9, 3)} " * 4)
    ]
    rows = []
    for doc_id in range(660):
        words = items[doc_id % len(items)][1].split()
        for _ in range(rng.choice([1, 1, 2, 3])):
            position = rng.randrange(len(words))
            inserted = make_random_text(rng.choice([0, 4, 5, 5, 18]), doc_id)
            words[position : position + rng.choice([0, 0, 4])] = inserted.split()
        prefix = make_random_text(rng.choice([0, 480]) + rng.randrange(40), "before")
        rows.append((doc_id, f"{prefix} {' '.join(words * rng.choice([1, 1, 2]))}"))
    configure(BROADCAST_LIMIT_SETTING, limit)
    expected = list(brute_force(rows, items))
    assert 200 < len(expected) < len(rows)
    assert_same_rows(
        find_contamination(documents(spark, rows), make_benchmark_df(spark, items)),
        expected,
    )


def test_index_finds_exactly_the_fingerprints_within_hamming_radius(spark):
    rng, rules = random.Random(3), MatchRules()
    word_hashes = [rng.getrandbits(64) - 2**63 for _ in range(16)]
    simhash = sum(
        1 << bit for bit in range(63) if sum(h >> bit & 1 for h in word_hashes) > 8
    )
    item_df = spark.createDataFrame(
        [(0, word_hashes, 16, 16)], "item long, words array<long>, length int, size int"
    )
    probes = [
        (flips, 16, simhash ^ sum(1 << bit for bit in rng.sample(range(63), flips)))
        for flips in range(rules.radius + 3)
        for _ in range(200)
    ]
    windows_df = spark.createDataFrame(probes, "flips int, size int, fingerprint long")
    candidates_df = decontamination._find_candidates(
        windows_df, decontamination._build_window_index(item_df, [16], rules), rules
    )
    assert_same_rows(
        candidates_df.groupBy("flips").count(),
        [(n, 200) for n in range(rules.radius + 1)],
    )


@pytest.mark.parametrize("exhaustive, cap", [(True, 2_000), (False, 100_000)])
def test_drops_same_rows_when_benchmark_exceeds_broadcast_limit(
    spark, configure, exhaustive, cap
):
    items = [(n, make_random_text(20, f"item{n}")) for n in range(6)]
    clean_df = documents(spark, make_edge_case_rows(100))
    configure(BROADCAST_LIMIT_SETTING, cap)
    docs_df = clean_df.union(documents(spark, items))
    rules = MatchRules(exhaustive=exhaustive)
    result_df = drop_contaminated(docs_df, make_benchmark_df(spark, items), rules=rules)
    assert result_df.columns == clean_df.columns
    assert_same_rows(result_df, clean_df.collect())


@pytest.mark.parametrize(
    "rows, items",
    [([], [(1, make_random_text(20, 1))]), ([(1, make_random_text(20, 1))], [])],
)
def test_empty_corpus_or_benchmark_returns_no_matches(spark, rows, items):
    matches_df = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items)
    )
    assert (
        matches_df.columns == ["doc_id", "item_id", "similarity", "start_word"]
        and matches_df.isEmpty()
    )
