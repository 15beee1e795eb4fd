-- uses: current_texts
SELECT doc_id, content, if(is_post, NULL, row_id) AS change_id FROM current_texts
