-- uses: posts, comments
SELECT c.id, post_id, c.score, p.subreddit, p.category FROM comments c JOIN posts p ON p.id = post_id
