-- uses: measured_posts
SELECT created::DATE AS date, subreddit, count(*) AS post_count, avg(score) AS score,
       avg(sentiment_compound) AS sentiment_compound, avg(num_comments) AS num_comments
FROM measured_posts
WHERE subreddit IS NOT NULL
GROUP BY ALL
