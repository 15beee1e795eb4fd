SELECT *
FROM (
    SELECT set_name, cluster_id, list_filter(centroid, lambda x: isfinite(x)) AS centroid
    FROM centroid_sets c
    WHERE len(c.centroid) = 50
)
WHERE len(centroid) = 50
