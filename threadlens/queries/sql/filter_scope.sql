-- uses: posts
SELECT scope, id, category, subreddit, title, score
FROM (
    SELECT 'category' AS scope, * FROM posts WHERE category = 'Screens & Sounds'
    UNION ALL
    SELECT 'subreddit', * FROM posts WHERE subreddit = 'pixelquesting'
    UNION ALL
    SELECT 'both', * FROM posts WHERE category = 'Screens & Sounds' AND subreddit = 'pixelquesting'
)
