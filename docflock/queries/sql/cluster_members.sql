-- uses: assign_clusters
WITH numbered AS (
    SELECT
        set_name, cluster_id, doc_id,
        (row_number() OVER (PARTITION BY set_name, cluster_id ORDER BY doc_id) - 1) // 1000
            AS page_no,
        count(*) OVER (PARTITION BY set_name, cluster_id) AS cluster_size
    FROM assign_clusters JOIN doc_vectors USING (vec_row)
)
SELECT
    set_name, cluster_id, page_no, count(*)::INTEGER AS n_members, cluster_size,
    string_agg(doc_id, ',' ORDER BY doc_id) AS member_ids
FROM numbered
GROUP BY ALL
