"""Test sampling and sketches on synthetic tables large enough to yield approximate results."""

from datetime import datetime, timezone

import numpy as np
import pytest

from docflock.queries import stored_centroids
from tests import odd_tables
from tests.brute_force import guarantees
from tests.brute_force.dataset import Dataset
from tests.comparison import collect_rows

NUM_ROWS = 20_000


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = np.random.default_rng(9)
    data_dir = tmp_path_factory.mktemp("large-tables")
    topics = rng.gamma(0.5, 4, (3, 50))
    features = rng.poisson(topics[np.arange(NUM_ROWS) % 3]).astype(float).tolist()
    bodies = [
        f"w{a} w{b} w{c}" for a, b, c in rng.integers(200_000, size=(NUM_ROWS, 3))
    ]
    created_at = datetime(2024, 1, 1, tzinfo=timezone.utc)
    odd_tables.write(
        data_dir,
        doc_vectors=[(n, f"d{n}", vector) for n, vector in enumerate(features)],
        center_lines=[(n + 1, f"d{n}") for n in range(3)],
        centroid_sets=[
            ("medium", n, topic.tolist()) for n, topic in enumerate(topics[:2])
        ],
        posts=[
            (n, f"site{n % 2}.xml", str(n), "1", None, created_at, None, None, body)
            for n, body in enumerate(bodies)
        ],
    )
    return str(data_dir)


def test_approx_distance_quantiles_are_within_error_bounds(spark, folder):
    rows = collect_rows(stored_centroids.approx_distance_quantiles(spark, folder))
    guarantees.approx_distance_quantiles(Dataset(folder), rows)
