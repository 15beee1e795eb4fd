-- uses: post_vectors, site_centroids
WITH measured AS (
    SELECT
        post_row, site, other.site AS other_site,
        1 - list_cosine_similarity(features, other.centroid) AS raw,
        if(raw < 1e-9, 0, raw) AS apart
    FROM (SELECT *, unnest((SELECT list(s) FROM site_centroids s)) AS other FROM post_vectors)
)
SELECT
    post_row, site,
    first(other_site ORDER BY round(raw, 9), other_site) FILTER (site <> other_site) AS best_site,
    min(apart) FILTER (site = other_site) AS own_distance,
    first(apart ORDER BY round(raw, 9), other_site) FILTER (site <> other_site) AS best_distance
FROM measured
GROUP BY post_row, site
HAVING own_distance - best_distance > 0.1
