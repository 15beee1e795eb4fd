-- uses: current_texts, bucket_counts
WITH members AS (
    SELECT true AS is_old, is_post, max(row_id) AS row_id
    FROM texts WHERE is_post GROUP BY is_post, doc_id
    UNION ALL
    SELECT false, is_post, row_id FROM current_texts
)
SELECT
    bucket::INTEGER AS bucket,
    count(*) FILTER (is_old) AS old_doc_freq,
    count(*) FILTER (NOT is_old) AS doc_freq,
    (SELECT count(*) FROM current_texts) AS n_docs,
    ln(((SELECT count(*) FROM current_texts) + 1) / (doc_freq + 1)) AS idf
FROM range(50) buckets(bucket)
LEFT JOIN (members JOIN bucket_counts USING (is_post, row_id)) USING (bucket)
GROUP BY buckets.bucket
