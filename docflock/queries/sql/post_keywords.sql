-- uses: occurrences
WITH scored AS (
    SELECT
        row_id AS post_row, term,
        n * ln(((SELECT count(*) FROM posts) + 1) / (count(*) OVER (PARTITION BY term) + 1))
            AS score
    FROM (SELECT *, count(*) AS n FROM occurrences WHERE is_post AND term <> '' GROUP BY ALL)
)
SELECT
    post_row,
    (row_number() OVER (PARTITION BY post_row ORDER BY round(score, 9) DESC, term))::INTEGER
        AS rank,
    term, score
FROM scored
QUALIFY rank <= 3
