-- uses: occurrences, term_hashes
SELECT is_post, row_id, ((hash % 50 + 50) % 50)::INTEGER AS bucket, count(*) AS term_count
FROM occurrences JOIN term_hashes USING (term)
GROUP BY ALL
