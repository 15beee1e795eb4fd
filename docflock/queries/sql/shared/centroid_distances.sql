-- uses: usable_vectors, usable_centroids
-- Every vector's distance to each of the few stored centroids; null if either is all zero.
SELECT
    set_name, cluster_id, vec_row, doc_id,
    1 - list_dot_product(features, centroid) / nullif(
        sqrt(list_dot_product(features, features)) * sqrt(list_dot_product(centroid, centroid)), 0
    ) AS distance
FROM (
    SELECT *, unnest((SELECT list(c) FROM usable_centroids c), max_depth := 2) FROM usable_vectors
)
