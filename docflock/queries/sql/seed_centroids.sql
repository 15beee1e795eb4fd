-- uses: listed_seeds
SELECT cluster_id, unnest(range(50))::INTEGER AS dim, doc_id, vec_row, unnest(features) AS value
FROM listed_seeds
