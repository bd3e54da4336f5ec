-- uses: measured_posts, correlation_matrix
SELECT 'sentiment_by_category' AS chart, category AS x, series, avg((sentiment_category = series)::INT) AS value
FROM (SELECT *, unnest(['positive', 'negative', 'neutral']) AS series FROM measured_posts)
WHERE category IS NOT NULL GROUP BY category, series
UNION ALL
SELECT 'post_volume_by_hour', hour(created)::VARCHAR, '', count(*) FROM measured_posts GROUP BY hour(created)
UNION ALL
SELECT 'avg_score_by_subreddit', subreddit, '', avg(score)
FROM measured_posts WHERE subreddit IS NOT NULL GROUP BY subreddit
UNION ALL
SELECT 'correlation_heatmap', x, y, r FROM correlation_matrix
