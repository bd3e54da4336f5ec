-- uses: posts, keyword_choices
SELECT subreddit, row_number() OVER (PARTITION BY subreddit ORDER BY count(*) DESC, keyword)::INT AS rank,
       keyword, regexp_replace(keyword, '[^\x00-\x7F]', '?', 'g') AS safe_keyword, count(*) AS post_count
FROM posts JOIN keyword_choices USING (id)
WHERE subreddit IS NOT NULL
GROUP BY subreddit, keyword
QUALIFY rank <= 10
