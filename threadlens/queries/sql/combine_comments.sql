-- uses: comments, token_lists
SELECT id, row_no, post_id, subreddit, score, parent_id, link_id, created AS created_datetime,
       clean AS clean_body, processed_tokens
FROM comments JOIN token_lists USING (id)
WHERE kind = 'comment'
