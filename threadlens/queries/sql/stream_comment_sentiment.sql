-- uses: comment_moods
SELECT time_bucket(INTERVAL 6 HOUR, created) - to_hours(hours_back) AS period_start, subreddit,
       count(*) AS comment_count, avg(compound) AS avg_sentiment,
       100 * avg((label = 'positive')::INT) AS pos_percentage,
       100 * avg((label = 'negative')::INT) AS neg_percentage,
       100 * avg((label = 'neutral')::INT) AS neu_percentage
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM comment_moods)
WHERE subreddit IS NOT NULL
GROUP BY ALL
