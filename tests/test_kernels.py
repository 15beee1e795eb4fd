"""Property tests for executor-side centroid search. Small integers make exact ties frequent."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docflock.kernels.blocks import DenseBlock, SparseBlock, to_block
from docflock.kernels.codebook import Codebook, CentroidSearch, CentroidAccumulator

matrices = st.lists(
    st.lists(st.integers(-3, 3), min_size=3, max_size=3), min_size=1, max_size=8
)
layouts = st.sampled_from([DenseBlock, SparseBlock])
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def make_codebook(centroids):
    ids = np.arange(len(centroids))
    return Codebook(pa.array(["run"]), 0 * ids, ids, np.array(centroids, float))


def find_exact_nearest_ids(vector, centroids):
    """Return the IDs of all centroids at the minimum cosine distance, using exact fractions."""
    similarities = {}
    for cluster_id, centroid in enumerate(centroids):
        if any(vector) and any(centroid):
            dot_product = int(np.dot(vector, centroid))
            similarities[cluster_id] = Fraction(
                dot_product * abs(dot_product), int(np.dot(centroid, centroid))
            )
    return [
        cluster_id
        for cluster_id in similarities
        if similarities[cluster_id] == max(similarities.values())
    ] or [0]


@deterministic_settings
@given(matrices, matrices, layouts, st.sampled_from([1.0, 0.1, 7e5]))
def test_tie_breaking_matches_exact_arithmetic(vectors, centroids, layout, scale):
    features = layout.to_arrow(scale * np.array([[9, 9, 9], *vectors]))[1:]
    for vector, (nearest,) in zip(
        vectors, CentroidSearch("run")(make_codebook(centroids), features).to_pylist()
    ):
        tied_ids = find_exact_nearest_ids(vector, centroids)
        assert (nearest["first_id"], nearest["last_id"]) == (tied_ids[0], tied_ids[-1])


@deterministic_settings
@given(matrices, matrices, layouts)
def test_packed_blocks_add_each_vector_to_its_nearest_centroid(
    vectors, centroids, layout
):
    packed = to_block(layout.to_arrow(np.array(vectors, float)), 3).pack()
    accumulator = CentroidAccumulator(make_codebook(centroids))
    expected = np.zeros((len(centroids), 3))
    accumulator.add(0, layout.unpack(packed), "last")
    for vector in vectors:
        expected[find_exact_nearest_ids(vector, centroids)[-1]] += vector
    assert (
        accumulator.sums.tolist() == expected.tolist()
        and accumulator.size.sum() == len(vectors)
    )


@pytest.mark.parametrize("tie", ["first", "last"])
def test_large_codebook_computes_all_exact_distances_only_for_near_ties(
    tie, monkeypatch
):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(400, 50))
    vectors = rng.normal(size=(2000, 50))
    centroids[:5], centroids[5:10] = 3 * centroids[10:15], centroids[15:20] + 1e-9
    centroids[20], vectors[0] = 0, 0
    codebook = make_codebook(centroids)
    features = DenseBlock.to_arrow(vectors)
    exact = CentroidSearch("run")(codebook, features).flatten()
    labels = exact.field(f"{tie}_id").to_numpy()
    distances = exact.field("distance").fill_null(0)
    recorded_norms = []
    original_dots = DenseBlock.dots
    monkeypatch.setattr(
        DenseBlock,
        "dots",
        lambda b, m: recorded_norms.extend(b.norms) or original_dots(b, m),
    )

    accumulator = CentroidAccumulator(codebook)
    accumulator.add(0, to_block(features, 50), tie)

    assert accumulator.size.tolist() == np.bincount(labels, minlength=400).tolist()
    assert accumulator.sse == pytest.approx(
        np.bincount(labels, distances.to_numpy() ** 2, 400), rel=1e-12
    )
    assert accumulator.sums == pytest.approx(np.eye(400)[labels].T @ vectors)
    assert (
        accumulator.n_undefined.sum() == 1
        and 0 < len(recorded_norms) < len(vectors) / 10
    )


@pytest.mark.parametrize("scale", [1e-200, 1e200])
def test_distance_is_stable_at_extreme_magnitudes(scale):
    (nearest,) = CentroidSearch("run")(
        make_codebook([[scale, 0]]), pa.array([[3 * scale, 4 * scale]])
    )[0].as_py()
    assert nearest["distance"] == pytest.approx(0.4)


@pytest.mark.parametrize("flawed", [None, [1.0], [1.0, None], [1.0, float("nan")]])
def test_rejects_invalid_vectors(flawed):
    with pytest.raises(ValueError, match="every vector must hold"):
        to_block(pa.array([[1.0, 2.0], flawed]), 2)
