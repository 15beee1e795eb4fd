"""Expected rows for the queries over precomputed vectors."""

import math
from collections import Counter
from itertools import combinations

import numpy as np

from tests.brute_force import basics
from tests.brute_force.basics import (
    Record,
    distance,
    group_by_key,
    kmeans,
    mean,
    snap_to_zero,
    squares,
)
from tests.brute_force.posts import purity


def distinct_vectors(data):
    for doc_id, rows in group_by_key(data.vectors, lambda row: row.doc_id).items():
        yield doc_id, rows[-1].vec_row, len(rows), math.hypot(*rows[-1].features)


def seed_centroids(data):
    for key, seed in enumerate(data.listed(data.vectors)):
        for dim, value in enumerate(seed.features):
            yield key, dim, seed.doc_id, seed.vec_row, value


def run_seed_lookup(data):
    for run in (run for run in data.runs if run.status == "listed"):
        rows = [
            data.documents[i].vec_row if i in data.documents else None for i in run.ids
        ]
        for key, (doc_id, row) in enumerate(zip(run.ids, rows)):
            yield run.run_id, key, run.k, doc_id, row, None not in rows


def farthest_first_seeds(data):
    seeds = [data.directed_documents[0]]
    seed_dist = None
    while len(seeds) <= 6 and (seed_dist is None or seed_dist > 1e-9):
        yield len(seeds) - 1, seeds[-1].doc_id, seeds[-1].vec_row, seed_dist
        candidates = [
            (
                min(distance(document.features, seed.features) for seed in seeds),
                document,
            )
            for document in data.directed_documents
        ]
        seed_dist, farthest = max(candidates, key=lambda entry: round(entry[0], 9))
        seeds.append(farthest)


def seed_neighbours(data):
    for key, seed in enumerate(data.listed(data.vectors)):
        candidates = [d for d in data.directed_documents if d.doc_id != seed.doc_id]
        neighbours = [
            (d.doc_id, distance(d.features, seed.features)) for d in candidates
        ]
        neighbours = sorted(
            (n for n in neighbours if n[1] is not None),
            key=lambda n: (round(n[1], 9), n[0]),
        )
        for rank, (doc_id, dist) in enumerate(neighbours[:20], 1):
            yield key, rank, seed.doc_id, doc_id, snap_to_zero(dist)


def assign_clusters(data):
    for name, members in data.assigned.items():
        for member in members:
            first_nearest = basics.find_nearest_centroid(
                member.features, data.sets[name], "first"
            )[0]
            yield name, member.vec_row, member.cluster, first_nearest, member.distance


def cluster_members(data):
    for name in data.sets:
        for key, members in data.clusters(name).items():
            ids = sorted(member.doc_id for member in members)
            for start in range(0, len(ids), 1000):
                page = ids[start : start + 1000]
                yield name, key, start // 1000, len(page), len(ids), ",".join(page)


def update_centroids(data):
    for name, members in data.assigned.items():
        clusters = data.clusters(name)
        for key, centroid in basics.compute_cluster_means(members).items():
            for dim, value in enumerate(centroid):
                yield name, key, dim, value, len(clusters[key])


def cluster_sse(data):
    for name, members in data.assigned.items():
        distances = [member.distance for member in members]
        n_clusters = len(data.clusters(name))
        yield name, len(members), n_clusters, distances.count(None), squares(distances)


def centroid_shift(data):
    for name, centroids in data.sets.items():
        means = basics.compute_cluster_means(data.assigned[name])
        shifts = {
            key: float(np.abs(means[key] - centroids[key]).max()) for key in means
        }
        converged = {key: shifts.get(key, math.inf) <= 0.01 for key in centroids}
        for key in centroids:
            yield name, key, snap_to_zero(shifts.get(key)), converged[key], all(
                converged.values()
            )


def to_normalized_matrix(items):
    return np.array([item.features / math.hypot(*item.features) for item in items])


def cluster_silhouette(data):
    for name in data.sets:
        matrices = {
            key: to_normalized_matrix(group)
            for key, group in data.clusters(name, True).items()
        }
        scores = {key: [] for key in matrices}
        for key, matrix in matrices.items():
            for index, vector in enumerate(matrix):
                a = mean(np.delete(1 - matrix @ vector, index))
                b = min(
                    (np.mean(1 - matrices[k] @ vector) for k in matrices if k != key),
                    default=None,
                )
                is_degenerate = a is None or b is None or max(a, b) < 1e-9
                scores[key].append(0.0 if is_degenerate else (b - a) / max(a, b))
        overall_score = mean(score for group in scores.values() for score in group)
        for key, group in scores.items():
            yield name, key, len(group), mean(group), overall_score


def cluster_separation(data):
    for name, centroids in data.sets.items():
        scatter = {
            k: mean(m.distance for m in g) for k, g in data.clusters(name, True).items()
        }
        most_similar = {}
        for key in scatter:
            separations = {
                other: distance(centroids[key], centroids[other])
                for other in sorted(scatter)
            }
            ratios = [
                (o, (scatter[key] + scatter[o]) / d)
                for o, d in separations.items()
                if d >= 1e-9
            ]
            most_similar[key] = max(
                ratios, key=lambda entry: round(entry[1], 9), default=(None, None)
            )
        for key, neighbour in most_similar.items():
            yield name, key, scatter[key], *neighbour, mean(
                ratio for _, ratio in most_similar.values()
            )


def clustering_agreement(data):
    def count_pairs(labels):
        return sum(math.comb(count, 2) for count in Counter(labels).values())

    total = math.comb(len(data.vectors), 2)
    for names in combinations(sorted(data.sets), 2):
        left, right = (
            [member.cluster for member in data.assigned[name]] for name in names
        )
        a = count_pairs(left)
        b = count_pairs(right)
        both = count_pairs(zip(left, right))
        denominator = (a + b) * total - 2 * a * b
        yield *names, a, b, both, (
            2 * (both * total - a * b) / denominator if denominator else 1.0
        )


def ambiguous_documents(data):
    for name, centroids in data.sets.items():
        for row in data.vectors:
            candidates = [
                (distance(row.features, centroids[key]), -key) for key in centroids
            ]
            candidates = sorted(entry for entry in candidates if entry[0] is not None)
            if (
                len(candidates) > 1
                and (margin := candidates[1][0] - candidates[0][0]) < 0.01
            ):
                yield name, row.vec_row, row.doc_id, -candidates[0][1], -candidates[1][
                    1
                ], snap_to_zero(margin)


def cluster_outliers(data):
    for name in data.sets:
        for key, members in data.clusters(name, True).items():
            distances = [member.distance for member in members]
            threshold = np.mean(distances) + 3 * np.std(distances)
            for member in (
                member for member in members if member.distance - threshold > 1e-9
            ):
                yield name, member.vec_row, member.doc_id, key, member.distance, threshold


def cluster_map(data):
    members = [member for member in data.assigned["medium"] if member.features.any()]
    centered = to_normalized_matrix(members) - to_normalized_matrix(members).mean(
        axis=0
    )
    components = np.linalg.svd(centered, full_matrices=False)[2][:2]
    components = np.array([axis * np.sign(max(axis, key=abs)) for axis in components])
    return [
        (m.vec_row, m.cluster, *coords)
        for m, coords in zip(members, centered @ components.T)
    ]


def fit_clusters(data):
    fit = data.vector_fit
    for m in fit.members:
        yield m.vec_row, m.doc_id, m.cluster, m.distance, fit.iterations, fit.converged


def unit_length_fit(data):
    normalized = [
        Record(
            **vars(row) | {"features": row.features / (math.hypot(*row.features) or 1)}
        )
        for row in data.vectors
    ]
    fit = kmeans(normalized, data.listed(normalized))
    return [(m.vec_row, m.cluster, m.distance, fit.iterations) for m in fit.members]


def cluster_embeddings(data):
    rows = [
        row
        for row in data.table("embeddings", "vec_id")
        if basics.is_valid_vector(row.embedding, 64)
    ]
    rows = [Record(vec_id=row.vec_id, features=np.array(row.embedding)) for row in rows]
    fit = kmeans(rows, rows[:6])
    return [(m.vec_id, m.cluster, m.distance, fit.iterations) for m in fit.members]


def bisecting_clusters(data):
    def split_cluster(path, rows):
        candidates = [
            row for row in rows if distance(row.features, rows[0].features) > 1e-9
        ]
        if len(path) > 3 or not candidates:
            yield from ((row.vec_row, path, len(rows)) for row in rows)
        else:
            for key, child_rows in kmeans(
                rows, [rows[0], candidates[0]]
            ).clusters.items():
                yield from split_cluster(f"{path}{key}", child_rows)

    return split_cluster("r", [row for row in data.vectors if row.features.any()])


def per_site_clusters(data):
    for site, documents in group_by_key(
        data.directed_documents, lambda document: document.site
    ).items():
        fit = kmeans(documents, documents[:3], "first", 200)
        yield from (
            (m.doc_id, site, m.cluster, m.distance, fit.iterations) for m in fit.members
        )


def sweep_scores(data):
    for run, fit in data.vector_sweep:
        n_undefined = sum(member.distance is None for member in fit.members)
        metrics = (
            len(fit.clusters),
            fit.iterations,
            fit.converged,
            fit.sse,
            n_undefined,
        )
        yield run.run_id, run.k, *metrics


def iteration_history(data):
    for run, fit in data.vector_sweep:
        yield from (
            (run.run_id, n, run.k, *step) for n, step in enumerate(fit.history, 1)
        )


def best_run_per_k(data):
    curve = []
    for k, runs in sorted(
        group_by_key(data.vector_sweep, lambda pair: len(pair[1].clusters)).items()
    ):
        run, fit = min(runs, key=lambda pair: round(pair[1].sse, 4))
        curve.append(
            (
                k,
                len(runs),
                run.run_id,
                fit.sse,
                curve[-1][3] - fit.sse if curve else None,
            )
        )
    endpoints = [curve[0][0], curve[-1][0]], [curve[0][3], curve[-1][3]]
    chord_gaps = {row[0]: np.interp(row[0], *endpoints) - row[3] for row in curve[1:-1]}
    elbow = max(
        (k for k in chord_gaps if chord_gaps[k] > 0), key=chord_gaps.get, default=None
    )
    return [(*row, row[0] == elbow) for row in curve]


def sweep_site_agreement(data):
    for run, fit in data.vector_sweep:
        n = len(fit.members)
        clusters = Counter(member.cluster for member in fit.members)
        sites = Counter(member.site for member in fit.members)
        mutual_info = sum(
            count / n * math.log(count * n / (clusters[cluster] * sites[site]))
            for (cluster, site), count in Counter(
                (m.cluster, m.site) for m in fit.members
            ).items()
        )
        entropy_sum = -sum(
            c / n * math.log(c / n) for c in [*clusters.values(), *sites.values()]
        )
        nmi = (
            2 * mutual_info / entropy_sum if min(len(clusters), len(sites)) > 1 else 0.0
        )
        yield run.run_id, n, purity(fit), nmi


def consensus_groups(data):
    per_document = zip(*(fit.members for _, fit in data.vector_sweep))
    for group in group_by_key(
        per_document, lambda runs: tuple(m.cluster for m in runs)
    ).values():
        ids = sorted(runs[0].doc_id for runs in group)
        yield from ((doc_id, ids[0], len(ids)) for doc_id in ids)
