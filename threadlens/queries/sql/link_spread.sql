-- uses: posts, comments
WITH shared AS (
    SELECT *, (SELECT count(*) FROM comments WHERE post_id = posts.id) AS replies
    FROM posts
    WHERE NOT is_self AND url <> ''
), arrivals AS (
    SELECT url, list(reached ORDER BY reached) AS reached
    FROM (SELECT url, min(created_utc) AS reached FROM shared WHERE subreddit IS NOT NULL GROUP BY url, lower(subreddit))
    GROUP BY url
)
SELECT url, count(*) AS post_count, count(DISTINCT lower(subreddit)) AS subreddit_count,
       first(id ORDER BY created_utc, id) AS first_post_id, first(subreddit ORDER BY created_utc, id) AS first_subreddit,
       min(created) AS first_posted, min(reached[2] - reached[1]) AS spread_seconds,
       coalesce(sum(score), 0)::BIGINT AS total_score, sum(replies)::BIGINT AS comment_count
FROM shared LEFT JOIN arrivals USING (url)
GROUP BY url
