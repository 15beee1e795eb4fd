"""Simple reference implementations of text processing, vector operations and k-means."""

import math
import re
from collections import Counter, defaultdict
from functools import cache
from types import SimpleNamespace as Record

import numpy as np
from pyspark.ml.feature import StopWordsRemover

TRIM_CHARS = "".join(map(chr, range(33)))


def group_by_key(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def get_latest_per_id(records):
    """Return the latest record for each ``doc_id``. ``records`` must be in load order."""
    return {record.doc_id: record for record in records}


def mean(values):
    values = [value for value in values if value is not None]
    return math.fsum(values) / len(values) if values else None


def squares(distances):
    return math.fsum(d * d for d in distances if d is not None)


def snap_to_zero(value):
    return 0.0 if value is not None and value < 1e-9 else value


@cache
def stop_words():
    return set(StopWordsRemover.loadDefaultStopWords("english"))


def split_tokens(text):
    tokens = re.split("[ \t\n\x0b\x0c\r]", text.lower())
    while text and tokens and not tokens[-1]:
        tokens.pop()
    return tokens


def terms(text):
    return [token for token in split_tokens(text) if token not in stop_words()]


def remove_html_tags(html):
    return re.sub(
        "<[^\n\r\x85\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}]*?>", "", html or ""
    )


def to_document(post):
    post.site = post.file_name.split(".")[0]
    post.doc_id = f"{post.site}--{post.post_id or ''}--{post.post_type or ''}"
    post.content = remove_html_tags(post.body)
    post.terms = terms(post.content)
    return post


@cache
def murmur3(term):
    """Return the signed 32-bit x86 MurmurHash3 of a term with seed 42."""
    data, mask, state = term.encode(), 0xFFFFFFFF, 42

    def rotate_left(value, bits):
        return (value << bits | value >> (32 - bits)) & mask

    for offset in range(0, len(data), 4):
        block = data[offset : offset + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51 & mask, 15)
            * 0x1B873593
            & mask
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) & mask
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor & mask
    return state - 2**32 if state >= 2**31 else state


def count_buckets(document, width=50):
    return Counter(murmur3(term) % width for term in document.terms)


def compute_idf_rows(documents, width=50):
    """Return a (bucket, doc_freq, n_docs, idf) row for each hash bucket."""
    doc_freqs = Counter(
        bucket for document in documents for bucket in count_buckets(document, width)
    )
    n_docs = len(documents)
    return [
        (b, doc_freqs[b], n_docs, math.log((n_docs + 1) / (doc_freqs[b] + 1)))
        for b in range(width)
    ]


def add_tfidf_features(documents, width=50, fitted_on=None):
    """Return copies of the documents with TF-IDF ``features``. Wide vectors omit unused buckets."""
    idf_rows = compute_idf_rows(documents if fitted_on is None else fitted_on, width)
    bucket_weights = [
        (bucket, idf)
        for bucket, doc_freq, _, idf in idf_rows
        if doc_freq or width <= 1000
    ]
    result = []
    for document in documents:
        counts = count_buckets(document, width)
        features = np.array(
            [counts.get(bucket, 0) * idf for bucket, idf in bucket_weights]
        )
        result.append(Record(**vars(document) | {"features": features}))
    return result


def is_valid_vector(vector, width=50):
    return len(vector or []) == width and all(
        x is not None and math.isfinite(x) for x in vector
    )


def distance(left, right):
    norm_product = math.sqrt(np.dot(left, left)) * math.sqrt(np.dot(right, right))
    return float(1 - np.dot(left, right) / norm_product) if norm_product else None


def find_nearest_centroid(vector, centroids, tie_break="last"):
    """Return the nearest (cluster ID, cosine distance). ``centroids`` maps IDs to vectors."""
    sign = -1 if tie_break == "last" else 1
    candidates = [
        (distance(vector, centroid), sign * cluster_id, cluster_id)
        for cluster_id, centroid in centroids.items()
    ]
    min_distance, _, cluster_id = min(
        (c for c in candidates if c[0] is not None), default=(None, 0, min(centroids))
    )
    return cluster_id, snap_to_zero(min_distance)


def assign(records, centroids, tie_break="last"):
    assignments = (
        find_nearest_centroid(record.features, centroids, tie_break)
        for record in records
    )
    return [
        Record(**vars(r) | {"cluster": c, "distance": d})
        for r, (c, d) in zip(records, assignments)
    ]


def compute_cluster_means(members):
    clusters = group_by_key(members, lambda member: member.cluster)
    return {
        cluster_id: np.mean([m.features for m in group], axis=0)
        for cluster_id, group in clusters.items()
    }


def kmeans(records, seeds, tie_break="last", max_iter=100, tolerance=0.01):
    """Run k-means from ``seeds``, either a list of records or a dict of cluster IDs to vectors."""
    means = (
        seeds if isinstance(seeds, dict) else dict(enumerate(s.features for s in seeds))
    )
    history, converged = [], False
    while not converged and len(history) < max_iter:
        centroids = means
        members = assign(records, centroids, tie_break)
        means = compute_cluster_means(members)
        max_shift = max(
            float(np.abs(means[cluster_id] - centroids[cluster_id]).max())
            for cluster_id in means
        )
        converged = len(means) == len(centroids) and max_shift <= tolerance
        history.append((len(means), snap_to_zero(max_shift), converged))
    return Record(
        members=members,
        clusters=group_by_key(members, lambda member: member.cluster),
        centroids={cluster_id: centroids[cluster_id] for cluster_id in means},
        history=history,
        iterations=len(history),
        converged=converged,
        sse=squares(member.distance for member in members),
    )
