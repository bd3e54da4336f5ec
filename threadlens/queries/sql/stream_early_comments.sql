-- uses: posts, comments
SELECT post_id, p.subreddit, count(*) AS early_comments, min(c.created_utc - p.created_utc) AS first_delay_seconds
FROM comments c JOIN posts p ON p.id = post_id
WHERE c.created_utc - p.created_utc BETWEEN 0 AND 3600
GROUP BY ALL
