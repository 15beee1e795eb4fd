-- uses: bucket_counts
SELECT row_id AS post_row, bucket, term_count FROM bucket_counts WHERE is_post
