-- Posts and the feed's distinct changes as documents. A row_id is a post_row or a change_id.
SELECT
    is_post, row_id, is_deleted, changed_at,
    split_part(file_name, '.', 1) AS site,
    site || '--' || coalesce(post_id, '') || '--' || coalesce(post_type, '') AS doc_id,
    regexp_replace(coalesce(body, ''), '<[^>\n\r\x{85}\x{2028}\x{2029}]*>', '', 'g') AS content
FROM (
    SELECT true AS is_post, post_row AS row_id, false AS is_deleted, * FROM posts
    UNION ALL BY NAME
    SELECT DISTINCT false AS is_post, change_id AS row_id, * FROM post_feed
)
