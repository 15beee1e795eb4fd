SELECT *
FROM (
    SELECT vec_row, doc_id, list_filter(features, lambda x: isfinite(x)) AS features
    FROM doc_vectors v
    WHERE len(v.features) = 50
)
WHERE len(features) = 50
