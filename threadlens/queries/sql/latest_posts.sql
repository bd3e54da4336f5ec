-- uses: posts
SELECT id, subreddit, row_number() OVER (PARTITION BY subreddit ORDER BY created_utc DESC, id)::INT AS rank,
       created AS created_datetime, title, score
FROM posts
WHERE subreddit IS NOT NULL
QUALIFY rank <= 500
