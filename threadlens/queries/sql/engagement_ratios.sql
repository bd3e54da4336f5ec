-- uses: posts, comments
SELECT subreddit, count(*) AS post_count, sum(collected)::BIGINT AS comment_count,
       comment_count / post_count AS comment_to_post_ratio,
       sum(num_comments) / nullif(sum(score), 0) AS comments_per_upvote
FROM (SELECT *, (SELECT count(*) FROM comments c WHERE c.post_id = p.id) AS collected FROM posts p)
WHERE subreddit IS NOT NULL
GROUP BY subreddit
