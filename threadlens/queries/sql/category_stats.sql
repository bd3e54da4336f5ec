-- uses: posts
SELECT category, count(*) AS post_count, avg(score) AS avg_score, avg(num_comments) AS avg_comments,
       row_number() OVER (ORDER BY post_count DESC, category)::INT AS rank
FROM posts
WHERE category IS NOT NULL
GROUP BY category
