-- uses: posts, comments
SELECT 'post' AS kind, id, selftext AS text, author, subreddit, category, score, created FROM posts
UNION ALL
SELECT 'comment', id, body, author, subreddit, category, score, created FROM comments
