-- uses: usable_vectors
SELECT row_number() OVER (ORDER BY doc_id, vec_row) - 1 AS cluster_id, *
FROM usable_vectors
WHERE doc_id IN (SELECT line_text FROM center_lines)
