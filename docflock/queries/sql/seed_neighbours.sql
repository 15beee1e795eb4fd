-- uses: listed_seeds, distinct_vectors
WITH measured AS (
    SELECT
        seed.cluster_id, seed.doc_id AS seed_doc_id, doc_id,
        1 - list_dot_product(features, seed.features)
            / nullif(norm * sqrt(list_dot_product(seed.features, seed.features)), 0) AS apart
    FROM (
        SELECT *, unnest((SELECT list(s) FROM listed_seeds s)) AS seed
        FROM distinct_vectors JOIN usable_vectors USING (doc_id, vec_row)
    )
)
SELECT
    cluster_id,
    (row_number() OVER (PARTITION BY cluster_id ORDER BY round(apart, 9), doc_id))::INTEGER AS rank,
    seed_doc_id, doc_id, if(apart < 1e-9, 0, apart) AS distance
FROM measured
WHERE apart IS NOT NULL AND doc_id <> seed_doc_id
QUALIFY rank <= 20
