-- uses: text_terms
SELECT is_post, row_id, unnest(terms) AS term FROM text_terms
