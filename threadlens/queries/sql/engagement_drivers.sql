-- uses: measured_posts
WITH levels AS (
    SELECT category, score, num_comments, sentiment_category AS sentiment,
           CASE WHEN total_length < 20 THEN 'short' WHEN total_length < 100 THEN 'medium' ELSE 'long' END
               AS length,
           if(isodow(created) >= 6, 'weekend', 'weekday') AS day,
           CASE is_self WHEN true THEN 'text' WHEN false THEN 'link' END AS type
    FROM measured_posts
    WHERE category IS NOT NULL
)
SELECT category, factor, level, count(*) AS post_count, avg(score) AS avg_score,
       median(score) AS median_score, avg(num_comments) AS avg_comments
FROM (UNPIVOT levels ON sentiment, length, day, type INTO NAME factor VALUE level)
GROUP BY ALL
