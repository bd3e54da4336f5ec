-- uses: posts
SELECT 'all' AS scope, * REPLACE ('' AS category) FROM posts
UNION ALL
SELECT 'category', * FROM posts WHERE category IS NOT NULL
