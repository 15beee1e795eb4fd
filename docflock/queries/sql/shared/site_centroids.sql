-- uses: text_weights
SELECT site, list(mean ORDER BY bucket) AS centroid
FROM (SELECT site, bucket, avg(weight) AS mean FROM text_weights WHERE is_post GROUP BY ALL)
GROUP BY site
HAVING max(mean) > 0
