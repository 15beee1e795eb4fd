-- uses: assign_clusters
SELECT
    set_name,
    count(*) AS n_docs,
    count(DISTINCT cluster_id)::INTEGER AS n_clusters,
    count(*) - count(distance) AS n_undefined,
    coalesce(sum(distance * distance), 0) AS sse
FROM assign_clusters
GROUP BY set_name
