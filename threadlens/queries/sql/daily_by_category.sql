-- uses: measured_posts
SELECT created::DATE AS date, category, count(*) AS post_count, avg(score) AS score,
       avg(sentiment_compound) AS sentiment_compound, avg(num_comments) AS num_comments
FROM measured_posts
WHERE category IS NOT NULL
GROUP BY ALL
