-- uses: centroid_distances
WITH ordered AS (
    SELECT
        set_name, vec_row, doc_id,
        list(cluster_id ORDER BY distance, cluster_id DESC) AS ids,
        list(distance ORDER BY distance)[2] - min(distance) AS gap
    FROM centroid_distances
    WHERE distance IS NOT NULL
    GROUP BY ALL
)
SELECT
    set_name, vec_row, doc_id, ids[1] AS cluster_id, ids[2] AS second_cluster_id,
    if(gap < 1e-9, 0, gap) AS margin
FROM ordered
WHERE gap < 0.01
