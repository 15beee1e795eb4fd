-- uses: text_weights
-- The posts whose vector is not all zero.
SELECT row_id AS post_row, site, list(weight ORDER BY bucket) AS features
FROM text_weights
WHERE is_post
GROUP BY ALL
HAVING max(weight) > 0
