-- uses: occurrences, term_hashes
SELECT
    width,
    ((hash % width + width) % width)::INTEGER AS bucket,
    count(*) AS n_distinct,
    sum(n)::BIGINT AS n_occurrences,
    first(term ORDER BY n DESC, term) AS top_term,
    max(n) / sum(n) AS top_share
FROM (SELECT term, count(*) AS n FROM occurrences WHERE is_post GROUP BY term)
JOIN (SELECT *, unnest([50, 75, 100]) AS width FROM term_hashes) USING (term)
GROUP BY 1, 2
