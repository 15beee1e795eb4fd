-- uses: site_centroids
WITH measured AS (
    SELECT
        site, other.site AS other_site,
        1 - list_cosine_similarity(centroid, other.centroid) AS apart
    FROM (SELECT *, unnest((SELECT list(s) FROM site_centroids s)) AS other FROM site_centroids)
)
SELECT
    site, other_site, if(apart < 1e-9, 0, apart) AS distance,
    (row_number() OVER (PARTITION BY site ORDER BY round(apart, 9), other_site))::INTEGER AS rank
FROM measured
WHERE site <> other_site
