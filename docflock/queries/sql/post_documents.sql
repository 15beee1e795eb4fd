-- uses: texts
SELECT row_id AS post_row, site, doc_id, content FROM texts WHERE is_post
