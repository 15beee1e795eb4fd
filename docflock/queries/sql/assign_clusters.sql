-- uses: centroid_distances
SELECT
    set_name, vec_row,
    first(d.cluster_id ORDER BY d.distance, if(d.distance IS NULL, 1, -1) * d.cluster_id)
        AS cluster_id,
    first(d.cluster_id ORDER BY d.distance, d.cluster_id) AS sweep_cluster_id,
    if(min(d.distance) < 1e-9, 0, min(d.distance)) AS distance
FROM centroid_distances d
GROUP BY set_name, vec_row
