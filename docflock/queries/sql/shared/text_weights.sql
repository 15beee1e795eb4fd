-- uses: texts, bucket_counts, idf_weights
SELECT is_post, row_id, is_deleted, site, doc_id, bucket, coalesce(term_count, 0) * idf AS weight
FROM (SELECT *, unnest(range(50))::INTEGER AS bucket FROM texts)
JOIN idf_weights USING (bucket)
LEFT JOIN bucket_counts USING (is_post, row_id, bucket)
