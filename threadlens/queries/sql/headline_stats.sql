-- uses: measured_posts, correlation_matrix
WITH busiest_band AS (
    SELECT (hour(created) + unnest([21, 22, 23, 24])) % 24 AS start FROM measured_posts
), band AS (
    SELECT start, count(*) AS posts FROM busiest_band GROUP BY start ORDER BY posts DESC, start LIMIT 1
), subreddit_means AS (
    SELECT avg(sentiment_compound) AS mean FROM measured_posts WHERE subreddit IS NOT NULL GROUP BY subreddit
)
SELECT avg(sentiment_compound) AS avg_sentiment, avg(num_comments) AS avg_comments,
       (SELECT start::INT FROM band) AS busiest_band_start, (SELECT posts FROM band) AS busiest_band_posts,
       avg((sentiment_category = 'negative')::INT) AS negative_share,
       (SELECT r FROM correlation_matrix WHERE x = 'total_length' AND y = 'num_comments') AS length_engagement_r,
       (SELECT var_samp(mean) FROM subreddit_means) AS subreddit_sentiment_variance
FROM measured_posts
