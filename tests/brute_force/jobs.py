"""Expected output of the file-based and streaming jobs."""

import numpy as np

from tests.brute_force import basics
from tests.brute_force.basics import group_by_key, get_latest_per_id, mean
from tests.brute_force.posts import get_positive_weights


def ingest_dump_posts(data):
    for p in data.dump_posts:
        yield p.file_name, p.row_no, p.site, p.post_id, p.post_type, p.doc_id, p.content


def stream_dump_ingest(data):
    return [(p.file_name, p.row_no, p.doc_id, len(p.content)) for p in data.dump_posts]


def vectorize_job(data):
    return [
        (p.file_name, p.row_no, *entry)
        for p in data.dump_posts
        for entry in get_positive_weights(p)
    ]


def read_sweep_runs(data):
    for run in data.runs:
        seeds = (None, None) if run.ids is None else (len(run.ids), ",".join(run.ids))
        yield run.run_id, run.file_name, run.line_no, run.status, run.k, *seeds


def single_run_job(data):
    for key, members in data.dump_fit.clusters.items():
        for m in members:
            yield m.file_name, m.row_no, m.doc_id, key, m.distance, len(members)


def single_run_text(data):
    for key, members in data.dump_fit.clusters.items():
        yield from (
            (key, len(members), m.doc_id, m.file_name, m.row_no) for m in members
        )


def single_run_restart(data):
    fit = data.dump_fit
    for key, centroid in fit.centroids.items():
        for dim, value in enumerate(centroid):
            yield key, dim, value, len(fit.clusters[key]), fit.iterations


def sweep_job(data):
    for run, fit in data.dump_sweep:
        yield from (
            (run.run_id, member.doc_id, run.k, member.cluster) for member in fit.members
        )


def sweep_restart(data):
    for run, fit in data.dump_sweep:
        for key, members in fit.clusters.items():
            ids = [member.doc_id for member in members]
            yield run.run_id, key, run.k, fit.iterations, len(ids), min(ids), max(ids)


def listed_sweep_lines(data):
    for run, fit in data.dump_sweep:
        groups = (
            sorted(m.doc_id for m in fit.clusters[key]) for key in sorted(fit.clusters)
        )
        yield f"({run.k}," + ",".join(f"({','.join(ids)})" for ids in groups) + ")"


def stream_assign_feed(data):
    members = basics.assign(data.live_changes, data.sets["medium"])
    return [(m.change_id, m.doc_id, m.cluster, m.distance) for m in members]


def stream_cluster_activity(data):
    def get_group_key(member):
        return (
            member.changed_at.replace(minute=0, second=0, microsecond=0),
            member.cluster,
        )

    groups = group_by_key(
        basics.assign(data.live_changes, data.sets["medium"]), get_group_key
    )
    return [
        (*key, len(group), mean(m.distance for m in group))
        for key, group in groups.items()
    ]


def stream_idf(data):
    return basics.compute_idf_rows(
        [c for c in get_latest_per_id(data.changes).values() if not c.is_deleted]
    )


def stream_online_centroids(data):
    centroids = dict(data.sets["medium"])
    weights = dict.fromkeys(centroids, 1)
    changes = [change for change in data.live_changes if change.features.any()]
    for _, batch in sorted(
        group_by_key(changes, lambda change: change.logged_at.date()).items()
    ):
        for key, members in group_by_key(
            basics.assign(batch, centroids), lambda m: m.cluster
        ).items():
            total = weights[key] * centroids[key] + np.sum(
                [m.features for m in members], axis=0
            )
            weights[key] += len(members)
            centroids[key] = total / weights[key]
    return [
        (key, d, x, weights[key])
        for key in centroids
        for d, x in enumerate(centroids[key])
    ]
