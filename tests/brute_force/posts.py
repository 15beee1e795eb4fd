"""Expected rows for the queries over posts, the change feed, dump files and other text tables."""

import math
import re
from collections import Counter
from datetime import timedelta
from fractions import Fraction

from tests.brute_force import basics
from tests.brute_force.basics import (
    Record,
    distance,
    group_by_key,
    get_latest_per_id,
    mean,
    snap_to_zero,
    squares,
)
from tests.brute_force.dataset import parse_dump


def validate_dump_files(data):
    by_file = group_by_key(data.dump_posts, lambda post: post.file_name)
    for dump in data.table("dump_files"):
        status, posts = parse_dump(dump.xml_text)[0], by_file[dump.file_name]
        counts = [
            len(posts),
            sum(not (post.post_id and post.post_type) for post in posts),
            sum(not post.body for post in posts),
            len(posts) - len(get_latest_per_id(posts)),
        ]
        has_bom = dump.xml_text.startswith("\N{ZERO WIDTH NO-BREAK SPACE}")
        yield dump.file_name, status, has_bom, *(
            counts if status == "ok" else [None] * 4
        )


def post_documents(data):
    return [(p.post_row, p.site, p.doc_id, p.content) for p in data.posts]


def document_id_conflicts(data):
    for doc_id, posts in group_by_key(data.posts, lambda post: post.doc_id).items():
        n_files = len({p.file_name for p in posts})
        n_bodies = len({p.body or "" for p in posts})
        cause = "name_clash" if n_files > 1 else "differing" if n_bodies > 1 else "copy"
        if len(posts) > 1:
            yield doc_id, len(posts), n_files, n_bodies, posts[-1].post_row, cause


def post_terms(data):
    for post in data.posts:
        yield post.post_row, len(basics.split_tokens(post.content)), len(
            post.terms
        ), " ".join(post.terms)


def hashed_term_counts(data):
    return [
        (p.post_row, *entry)
        for p in data.posts
        for entry in basics.count_buckets(p).items()
    ]


def idf_weights(data):
    return basics.compute_idf_rows(data.posts)


def get_positive_weights(document):
    return [
        (d, document.doc_id, w)
        for d, w in enumerate(document.features.tolist())
        if w > 0
    ]


def tfidf_vectors(data):
    return [
        (post.post_row, *entry)
        for post in data.posts
        for entry in get_positive_weights(post)
    ]


def feed_vectors(data):
    return [
        (c.change_id, *entry)
        for c in data.live_changes
        for entry in get_positive_weights(c)
    ]


def bucket_collisions(data):
    counts = Counter(term for post in data.posts for term in post.terms)
    for width in (50, 75, 100):
        for bucket, terms in group_by_key(
            counts, lambda term: basics.murmur3(term) % width
        ).items():
            total = sum(counts[t] for t in terms)
            top_term = min(terms, key=lambda t: (-counts[t], t))
            yield width, bucket, len(terms), total, top_term, counts[top_term] / total


def post_keywords(data):
    doc_freq = Counter(term for post in data.posts for term in set(post.terms))
    for post in data.posts:
        scores = {
            term: count * math.log((len(data.posts) + 1) / (doc_freq[term] + 1))
            for term, count in Counter(filter(None, post.terms)).items()
        }
        for rank, term in enumerate(
            sorted(scores, key=lambda t: (-round(scores[t], 9), t))[:3], 1
        ):
            yield post.post_row, rank, term, scores[term]


def answer_question_distance(data):
    questions = {(p.file_name, p.post_id): p for p in data.posts if p.post_type == "1"}
    for post in (post for post in data.posts if post.post_type == "2"):
        question = post.parent_id is not None and questions.get(
            (post.file_name, post.parent_id)
        )
        if question:
            yield post.post_row, question.post_row, snap_to_zero(
                distance(post.features, question.features)
            )
        else:
            yield post.post_row, None, None


def feed_drift(data):
    for name, centroids in data.sets.items():
        assignments = [
            [m for m in basics.assign(population, centroids) if m.distance is not None]
            for population in (data.posts, data.live_changes)
        ]
        for key in centroids:
            distances = [
                [m.distance for m in members if m.cluster == key]
                for members in assignments
            ]
            shares = [
                len(dists) / len(members) if members else None
                for dists, members in zip(distances, assignments)
            ]
            yield name, key, *map(len, distances), *shares, *map(mean, distances)


def cluster_posts(data):
    return [
        (m.post_row, m.doc_id, m.cluster, m.distance) for m in data.post_fit.members
    ]


def exact_convergence_fit(data):
    fit = data.fit_posts(32, tolerance=1e-10)
    for key, members in fit.clusters.items():
        yield key, len(members), squares(
            m.distance for m in members
        ), fit.iterations, fit.converged


def wide_vector_fit(data):
    fit = data.fit_posts(65_536)
    return [(m.post_row, m.cluster, m.distance, fit.iterations) for m in fit.members]


def purity(fit):
    majority_counts = (
        max(Counter(m.site for m in group).values()) for group in fit.clusters.values()
    )
    return sum(majority_counts) / len(fit.members)


def feature_width_sweep(data):
    for width in (50, 75, 100):
        fit = data.fit_posts(width)
        yield width, len(fit.clusters), fit.iterations, fit.converged, fit.sse, purity(
            fit
        )


def cluster_top_terms(data):
    doc_freq = Counter(term for post in data.posts for term in set(post.terms))
    for key, members in data.post_fit.clusters.items():
        counts = Counter(
            term for member in members for term in set(member.terms) if term
        )
        scores = {
            term: Fraction(count, len(members))
            - Fraction(doc_freq[term], len(data.posts))
            for term, count in counts.items()
        }
        for rank, term in enumerate(
            sorted(scores, key=lambda t: (-scores[t], t))[:10], 1
        ):
            yield key, rank, term, counts[term], float(scores[term])


def cluster_top_tags(data):
    for key, members in data.post_fit.clusters.items():
        tag_sets = [
            set(re.findall("<([^<>]+)>", (m.tags or "").lower())) for m in members
        ]
        counts = Counter(tag for tags in tag_sets for tag in tags)
        for rank, tag in enumerate(
            sorted(counts, key=lambda t: (-counts[t], t))[:5], 1
        ):
            yield key, rank, tag, counts[tag], counts[tag] / sum(map(bool, tag_sets))


def site_cluster_matrix(data):
    fit = data.post_fit
    for site, members in group_by_key(fit.members, lambda member: member.site).items():
        counts = Counter(member.cluster for member in members)
        top_cluster = min(counts, key=lambda key: (-counts[key], key))
        for key, n in counts.items():
            yield site, key, n, n / len(members), n / len(
                fit.clusters[key]
            ), key == top_cluster


def cluster_monthly_trend(data):
    dated_posts = [
        post
        for post in get_latest_per_id(data.post_fit.members).values()
        if post.created_at
    ]
    by_month = dict(
        group_by_key(dated_posts, lambda post: post.created_at.date().replace(day=1))
    )
    for month, posts in by_month.items():
        prev_posts = by_month.get((month - timedelta(days=1)).replace(day=1), [])
        for key in data.post_fit.clusters:
            count = sum(post.cluster == key for post in posts)
            yield month, key, count, count / len(posts), mean(
                p.cluster == key for p in prev_posts
            )


def cluster_exemplars(data):
    posts = [
        p
        for p in get_latest_per_id(data.post_fit.members).values()
        if p.distance is not None
    ]
    for key, members in group_by_key(posts, lambda post: post.cluster).items():
        members.sort(key=lambda member: (round(member.distance, 9), member.post_row))
        for rank, member in enumerate(members[:5], 1):
            yield key, rank, member.post_row, member.doc_id, member.title, member.distance


def rank_other_sites(data, vector, site):
    """Return (site, distance) pairs for every site except ``site``, nearest first."""
    distances = [
        (s, distance(vector, c)) for s, c in data.site_centroids.items() if s != site
    ]
    return sorted(distances, key=lambda entry: (round(entry[1], 9), entry[0]))


def site_distances(data):
    for site, centroid in data.site_centroids.items():
        for rank, (other_site, dist) in enumerate(
            rank_other_sites(data, centroid, site), 1
        ):
            yield site, other_site, snap_to_zero(dist), rank


def off_topic_posts(data):
    for post in (post for post in data.posts if post.features.any()):
        own_dist = distance(post.features, data.site_centroids[post.site])
        for nearest_site, dist in rank_other_sites(data, post.features, post.site)[:1]:
            if own_dist - snap_to_zero(dist) > 0.1:
                yield post.post_row, post.site, nearest_site, own_dist, snap_to_zero(
                    dist
                )


def merge_post_feed(data):
    return [(d.doc_id, d.content, getattr(d, "change_id", None)) for d in data.merged]


def refresh_idf(data):
    before = basics.compute_idf_rows(list(get_latest_per_id(data.posts).values()))
    return [
        (*old[:2], *new[1:])
        for old, new in zip(before, basics.compute_idf_rows(data.merged))
    ]


def get_clusters_by_doc_id(members):
    return {member.doc_id: member.cluster for member in members}


def refresh_assignments(data):
    before = get_clusters_by_doc_id(basics.assign(data.posts, data.sets["medium"]))
    after = get_clusters_by_doc_id(basics.assign(data.merged, data.sets["medium"]))
    for doc_id in before | after:
        old, new = before.get(doc_id), after.get(doc_id)
        outcome = "added" if old is None else "removed" if new is None else "moved"
        yield doc_id, old, new, "stayed" if old == new else outcome


def warm_start_migration(data):
    refit = basics.kmeans(
        basics.add_tfidf_features(data.merged), data.post_fit.centroids
    )
    before = get_clusters_by_doc_id(data.post_fit.members)
    after = get_clusters_by_doc_id(refit.members)
    transitions = Counter(
        (before.get(doc_id, -1), after.get(doc_id, -1)) for doc_id in before | after
    )
    return [(*transition, count) for transition, count in transitions.items()]


def fit_texts(rows, get_text):
    texts = basics.add_tfidf_features(
        [Record(**vars(r), terms=basics.terms(get_text(r))) for r in rows]
    )
    return basics.kmeans(texts, texts[:6])


def cluster_documents(data):
    fit = fit_texts(data.table("documents", "doc_id"), lambda row: row.text or "")
    for key, members in fit.clusters.items():
        distances = [member.distance for member in members]
        yield key, len(members), distances.count(None), squares(
            distances
        ), fit.iterations


def cluster_pages(data):
    fit = fit_texts(
        data.table("pages", "page_id"), lambda row: basics.remove_html_tags(row.html)
    )
    return [(m.page_id, m.url, m.cluster, m.distance) for m in fit.members]
