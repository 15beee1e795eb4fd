-- uses: assign_clusters
SELECT
    set_name, vec_row, doc_id, cluster_id, distance,
    avg(distance) OVER members + 3 * stddev_pop(distance) OVER members AS threshold
FROM assign_clusters JOIN doc_vectors USING (vec_row)
WINDOW members AS (PARTITION BY set_name, cluster_id)
QUALIFY distance - threshold > 1e-9
