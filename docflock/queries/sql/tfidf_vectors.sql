-- uses: text_weights
SELECT row_id AS post_row, bucket AS dim, doc_id, weight
FROM text_weights
WHERE is_post AND weight > 0
