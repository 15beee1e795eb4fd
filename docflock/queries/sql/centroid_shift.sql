-- uses: update_centroids, usable_centroids
SELECT
    set_name, cluster_id,
    if(moved < 1e-9, 0, moved) AS shift,
    coalesce(moved <= 0.01, false) AS settled,
    bool_and(settled) OVER (PARTITION BY set_name) AS set_converged
FROM (
    SELECT set_name, cluster_id, max(abs(value - centroid[dim + 1])) AS moved
    FROM usable_centroids LEFT JOIN update_centroids USING (set_name, cluster_id)
    GROUP BY ALL
)
