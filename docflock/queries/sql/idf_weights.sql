-- uses: bucket_counts
SELECT
    bucket::INTEGER AS bucket,
    count(row_id) FILTER (is_post) AS doc_freq,
    (SELECT count(*) FROM posts) AS n_docs,
    ln(((SELECT count(*) FROM posts) + 1) / (doc_freq + 1)) AS idf
FROM range(50) buckets(bucket) LEFT JOIN bucket_counts USING (bucket)
GROUP BY buckets.bucket
