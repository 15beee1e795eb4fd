-- uses: text_terms
SELECT
    row_id AS post_row,
    len(tokens)::INTEGER AS n_tokens,
    len(terms)::INTEGER AS n_terms,
    coalesce(array_to_string(terms, ' '), '') AS terms
FROM text_terms
WHERE is_post
