-- uses: post_documents
SELECT
    doc_id,
    count(*) AS n_rows,
    count(DISTINCT file_name) AS n_files,
    count(DISTINCT coalesce(body, '')) AS n_bodies,
    max(post_row) AS kept_row,
    CASE WHEN n_files > 1 THEN 'name_clash' WHEN n_bodies > 1 THEN 'differing' ELSE 'copy' END
        AS cause
FROM post_documents JOIN posts USING (post_row)
GROUP BY doc_id
HAVING n_rows > 1
