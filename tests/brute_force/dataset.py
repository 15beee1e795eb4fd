"""In-memory copies of the standard tables, with cached intermediate results shared by queries."""

import re
from functools import cache, cached_property
from xml.etree import ElementTree

import numpy as np
import pyarrow.parquet as pq

from tests.brute_force.basics import (
    TRIM_CHARS,
    Record,
    to_document,
    assign,
    group_by_key,
    kmeans,
    get_latest_per_id,
    is_valid_vector,
    add_tfidf_features,
)


def parse_dump(text):
    """Parse an XML dump into (status, list of post attribute dicts)."""
    text = text.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}").strip(TRIM_CHARS)
    try:
        return "ok", [row.attrib for row in ElementTree.fromstring(text).findall("row")]
    except ElementTree.ParseError:
        return "malformed" if text else "empty", []


def parse_run(line):
    """Parse a sweep line into (status, k, seed IDs)."""
    fields = line.split("|")
    k_text = fields[0].strip(TRIM_CHARS)
    seed_ids = [
        i.strip(TRIM_CHARS)
        for i in fields[-1].split(",")
        if i.strip(TRIM_CHARS) and len(fields) > 1
    ]
    if re.fullmatch("[+-]?[0-9]+", k_text) and -(2**31) <= int(k_text) < 2**31:
        if seed_ids or int(k_text) >= 1:
            return "listed" if seed_ids else "random", int(k_text), seed_ids
    return "invalid", None, None


@cache
class Dataset:
    def __init__(self, folder):
        self.folder = folder

    def table(self, name, *sort_cols):
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        return [
            Record(**row)
            for row in sorted(rows, key=lambda row: [row[c] for c in sort_cols])
        ]

    def listed(self, records):
        """Return the records whose IDs are in the seed list, in cluster ID order."""
        seed_ids = {line.line_text for line in self.table("center_lines")}
        return sorted(
            (record for record in records if record.doc_id in seed_ids),
            key=lambda record: record.doc_id,
        )

    def sweep(self, documents):
        """Return (run, fit) for each explicitly seeded run whose seeds are all in ``documents``."""
        return [
            (
                run,
                kmeans(
                    list(documents.values()),
                    [documents[i] for i in run.ids],
                    "first",
                    200,
                ),
            )
            for run in self.runs
            if run.status == "listed" and set(run.ids) <= set(documents)
        ]

    def fit_posts(self, width, tolerance=0.01):
        posts = add_tfidf_features(self.posts, width)
        return kmeans(posts, self.listed(posts), tolerance=tolerance)

    @cached_property
    def posts(self):
        return add_tfidf_features(
            [to_document(post) for post in self.table("posts", "post_row")]
        )

    @cached_property
    def post_fit(self):
        return self.fit_posts(50)

    @cached_property
    def site_centroids(self):
        posts_by_site = group_by_key(self.posts, lambda post: post.site)
        means = {
            site: np.mean([post.features for post in posts_by_site[site]], axis=0)
            for site in posts_by_site
        }
        return {site: centroid for site, centroid in means.items() if centroid.any()}

    @cached_property
    def changes(self):
        changes_by_id = {
            c.change_id: c for c in self.table("post_feed", "changed_at", "change_id")
        }
        return add_tfidf_features(
            [to_document(change) for change in changes_by_id.values()],
            fitted_on=self.posts,
        )

    @cached_property
    def live_changes(self):
        return [change for change in self.changes if not change.is_deleted]

    @cached_property
    def merged(self):
        latest_documents = get_latest_per_id(self.posts + self.changes).values()
        return [
            document
            for document in latest_documents
            if not getattr(document, "is_deleted", False)
        ]

    @cached_property
    def vectors(self):
        rows = [
            row
            for row in self.table("doc_vectors", "vec_row")
            if is_valid_vector(row.features)
        ]
        for row in rows:
            row.features, row.site = np.array(row.features), row.doc_id.split("--")[0]
        return rows

    @cached_property
    def documents(self):
        return get_latest_per_id(self.vectors)

    @cached_property
    def directed_documents(self):
        documents = sorted(
            self.documents.values(), key=lambda document: document.vec_row
        )
        return [document for document in documents if document.features.any()]

    @cached_property
    def vector_fit(self):
        return kmeans(self.vectors, self.listed(self.vectors))

    @cached_property
    def vector_sweep(self):
        return self.sweep(self.documents)

    @cached_property
    def sets(self):
        rows = [
            row
            for row in self.table("centroid_sets", "set_name")
            if is_valid_vector(row.centroid)
        ]
        return {
            name: {row.cluster_id: np.array(row.centroid) for row in group}
            for name, group in group_by_key(rows, lambda row: row.set_name).items()
        }

    @cached_property
    def assigned(self):
        return {
            name: assign(self.vectors, centroids)
            for name, centroids in self.sets.items()
        }

    def clusters(self, name, measured=False):
        """Group a centroid set's members by cluster. If ``measured``, exclude null distances."""
        members = [
            m for m in self.assigned[name] if m.distance is not None or not measured
        ]
        return group_by_key(members, lambda member: member.cluster)

    @cached_property
    def runs(self):
        lines = self.table("sweep_lines", "file_name", "line_no")
        for run_id, line in enumerate(lines):
            line.run_id, (line.status, line.k, line.ids) = run_id, parse_run(
                line.line_text
            )
        return lines

    @cached_property
    def dump_posts(self):
        posts = [
            Record(
                file_name=dump.file_name,
                row_no=row_no,
                post_id=row.get("Id", ""),
                post_type=row.get("PostTypeId", ""),
                body=row.get("Body", ""),
            )
            for dump in self.table("dump_files", "file_name")
            for row_no, row in enumerate(parse_dump(dump.xml_text)[1], 1)
        ]
        return add_tfidf_features([to_document(post) for post in posts])

    @cached_property
    def dump_fit(self):
        return kmeans(self.dump_posts, self.listed(self.dump_posts))

    @cached_property
    def dump_sweep(self):
        return self.sweep(get_latest_per_id(self.dump_posts))
