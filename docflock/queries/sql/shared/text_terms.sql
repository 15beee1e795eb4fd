-- uses: texts, stop_words
SELECT
    is_post, row_id,
    CASE
        WHEN regexp_full_match(content, '[ \t\n\v\f\r]+') THEN []
        ELSE regexp_split_to_array(
            regexp_replace(lower(content), '[ \t\n\v\f\r]+$', ''), '[ \t\n\v\f\r]'
        )
    END AS tokens,
    list_filter(tokens, lambda token: NOT list_contains(words, token)) AS terms
FROM (SELECT *, (SELECT words FROM stop_words) AS words FROM texts)
