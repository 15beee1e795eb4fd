-- uses: assign_clusters
SELECT set_name, cluster_id, dim, avg(x) AS value, count(*) AS cluster_size
FROM (
    SELECT set_name, cluster_id, unnest(range(50))::INTEGER AS dim, unnest(features) AS x
    FROM assign_clusters JOIN doc_vectors USING (vec_row)
)
GROUP BY ALL
