-- uses: posts, clean_text, post_tokens
SELECT id, row_no, listing, subreddit, category, score, num_comments, created AS created_datetime,
       clean_title, clean_selftext, full_clean_text, processed_tokens
FROM posts JOIN clean_text USING (row_no) JOIN post_tokens USING (id)
