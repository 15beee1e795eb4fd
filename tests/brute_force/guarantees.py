"""Invariant checks for queries whose exact output is unspecified. Each takes the result rows."""

import math
from collections import Counter

import numpy as np
from pytest import approx

from tests.brute_force import basics
from tests.brute_force.basics import Record, distance, group_by_key, kmeans, squares
from tests.brute_force.posts import rank_other_sites
from tests.brute_force.vectors import to_normalized_matrix
from tests.comparison import assert_same_rows


def random_seed_draws(data, rows):
    by_run = group_by_key(sorted(rows), lambda row: row[0])
    runs = [run for run in data.runs if run.status == "random"]
    assert list(by_run) == [run.run_id for run in runs]
    for run in runs:
        _, seed_indices, k_values, ids = zip(*by_run[run.run_id])
        assert list(seed_indices) == list(range(min(run.k, len(data.documents))))
        assert set(k_values) == {run.k}
        assert len(set(ids) & set(data.documents)) == len(ids)


def random_start_sweep(data, rows):
    draws = sorted((r[0], r[3], r[2], r[1]) for r in rows if r[3] is not None)
    random_seed_draws(data, draws)
    expected = []
    for (run_id, k), seeds in group_by_key(
        draws, lambda draw: (draw[0], draw[2])
    ).items():
        seed_indices = {doc_id: index for _, index, _, doc_id in seeds}
        seed_docs = [data.documents[doc_id] for doc_id in seed_indices]
        for m in kmeans(list(data.documents.values()), seed_docs, "first", 200).members:
            expected.append(
                (run_id, m.doc_id, k, seed_indices.get(m.doc_id), m.cluster, m.distance)
            )
    assert_same_rows(rows, expected)


def sampled_fit(data, rows):
    sampled = {row[0] for row in rows if row[1]}
    assert len(sampled) == approx(
        min(len(data.vectors), max(len(data.vectors) / 10, 1000)), rel=0.1
    )
    fit = kmeans(
        [v for v in data.vectors if v.vec_row in sampled], data.listed(data.vectors)
    )
    members = basics.assign(data.vectors, fit.centroids)
    expected = [
        (m.vec_row, m.vec_row in sampled, m.cluster, m.distance) for m in members
    ]
    assert_same_rows(rows, expected)
    assert squares(row[3] for row in rows) <= 1.1 * data.vector_fit.sse


def self_seeded_fit(data, rows):
    clusters = {row[0]: row[1] for row in rows}
    assert len(rows) == len(data.vectors)
    assert set(clusters.values()) <= set(range(len(data.listed(data.vectors))))
    members = [
        Record(features=v.features, cluster=clusters[v.vec_row]) for v in data.vectors
    ]
    means = basics.compute_cluster_means(members)
    recomputed_sse = squares(distance(m.features, means[m.cluster]) for m in members)
    assert (
        max(squares(row[2] for row in rows), recomputed_sse)
        <= 1.1 * data.vector_fit.sse
    )


def automatic_cluster_count(data, rows):
    assert sorted(row[:2] for row in rows) == [
        (v.vec_row, v.doc_id) for v in data.vectors
    ]
    assert {row[4] for row in rows} == {len({row[2] for row in rows})}
    assert (
        squares(row[3] for row in rows)
        < 0.9 * kmeans(data.vectors, data.vectors[:1]).sse
    )


def approx_site_vocabulary(data, rows):
    posts_by_site = group_by_key(data.posts, lambda post: post.site)
    vocabulary = {term for post in data.posts for term in post.terms if term}
    assert sorted(row[0] for row in rows) == sorted(posts_by_site)
    for site, n_posts, n_occurrences, site_terms, corpus_terms in rows:
        words = [term for post in posts_by_site[site] for term in post.terms if term]
        assert (n_posts, n_occurrences) == (len(posts_by_site[site]), len(words))
        assert site_terms == approx(len(set(words)), rel=0.05, abs=2)
        assert corpus_terms == approx(len(vocabulary), rel=0.05, abs=2)


def approx_distance_quantiles(data, rows):
    clusters = {
        (n, k): g for n in data.sets for k, g in data.clusters(n, measured=True).items()
    }
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(g)) for key, g in clusters.items()
    )
    for name, key, n, *estimates in rows:
        distances = sorted(member.distance for member in clusters[name, key])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            low = distances[max(math.floor((quantile - 0.005) * n), 1) - 1]
            high = distances[min(math.ceil((quantile + 0.005) * n) + 1, n) - 1]
            assert low - 1e-12 <= estimate <= high + 1e-12


def approx_related_documents(data, rows):
    unit_vectors = to_normalized_matrix(data.directed_documents)
    index_by_id = {
        document.doc_id: index for index, document in enumerate(data.directed_documents)
    }
    top_k, hits = min(5, len(index_by_id) - 1), 0
    for doc_id, neighbours in group_by_key(sorted(rows), lambda row: row[0]).items():
        distances = 1 - unit_vectors @ unit_vectors[index_by_id[doc_id]]
        threshold = np.sort(np.delete(distances, index_by_id[doc_id]))[top_k - 1] + 0.01
        assert [row[1] for row in neighbours] == list(
            range(1, len(neighbours) + 1)
        ) and len(neighbours) <= 5
        assert neighbours == sorted(
            neighbours, key=lambda row: (round(row[3], 9), row[2])
        )
        assert len({doc_id, *(row[2] for row in neighbours)}) == len(neighbours) + 1
        assert all(
            abs(row[3] - distances[index_by_id[row[2]]]) < 1e-9 for row in neighbours
        )
        hits += sum(row[3] <= threshold for row in neighbours)
    assert hits >= 0.88 * top_k * len(index_by_id)


def site_classifier(data, rows):
    changes = data.live_changes
    assert sorted(row[:2] for row in rows) == sorted(
        (c.change_id, c.site) for c in changes
    )
    predicted = {row[0]: row[2] for row in rows}
    assert set(predicted.values()) <= {post.site for post in data.posts}
    for duplicates in group_by_key(changes, lambda change: change.body or "").values():
        assert len({predicted[change.change_id] for change in duplicates}) == 1
    nonzero = [change for change in changes if change.features.any()]
    baseline = sum(
        rank_other_sites(data, c.features, None)[0][0] == c.site for c in nonzero
    )
    assert sum(row[1] == row[2] for row in rows) >= baseline - 0.02 * len(changes)


def soft_topic_mixtures(data, rows):
    assert Counter(row[0] for row in rows) == {post.post_row: 8 for post in data.posts}
    for mixture in group_by_key(rows, lambda row: row[0]).values():
        assert (
            sum(row[3] for row in mixture) == approx(1)
            and min(row[3] for row in mixture) >= 0
        )
    labels = {(row[2], row[4]) for row in rows}
    assert len(labels) == 8 and all(words for _, words in labels)
