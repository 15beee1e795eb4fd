-- uses: usable_vectors
SELECT
    doc_id,
    max(v.vec_row) AS vec_row,
    count(*) AS n_versions,
    arg_max(sqrt(list_dot_product(features, features)), v.vec_row) AS norm
FROM usable_vectors v
GROUP BY doc_id
