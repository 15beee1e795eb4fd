-- uses: texts
-- Each document after the whole feed.
SELECT * FROM texts
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY is_post, changed_at DESC, row_id DESC) = 1
    AND NOT is_deleted
