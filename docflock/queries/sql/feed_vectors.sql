-- uses: text_weights
SELECT row_id AS change_id, bucket AS dim, doc_id, weight
FROM text_weights
WHERE NOT is_post AND NOT is_deleted AND weight > 0
