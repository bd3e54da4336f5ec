-- uses: scored_writings, keyword_choices
WITH dated AS (
    SELECT id, subreddit, created::DATE AS date, sentiment_compound
    FROM scored_writings
    WHERE kind = 'post' AND subreddit IS NOT NULL
), days AS (
    SELECT subreddit, date, count(*) AS post_count, sum(sentiment_compound) AS mood,
           date - min(date) OVER (PARTITION BY subreddit) AS age
    FROM dated
    GROUP BY subreddit, date
), baselines AS (
    SELECT today.subreddit, today.date, avg(coalesce(earlier.post_count, 0)) AS baseline_mean,
           stddev_pop(coalesce(earlier.post_count, 0)) AS deviation,
           sum(earlier.mood) / sum(earlier.post_count) AS baseline_sentiment
    FROM (SELECT subreddit, date, date - unnest(range(1, 29))::INT AS before FROM days WHERE age >= 28) AS today
    LEFT JOIN days AS earlier ON earlier.subreddit = today.subreddit AND earlier.date = today.before
    GROUP BY ALL
), subjects AS (
    SELECT subreddit, date, list(keyword ORDER BY holders DESC, keyword)[:5] AS keywords
    FROM (SELECT subreddit, date, keyword, count(*) AS holders FROM dated JOIN keyword_choices USING (id) GROUP BY ALL)
    GROUP BY subreddit, date
)
SELECT subreddit, date, post_count, baseline_mean, (post_count - baseline_mean) / greatest(deviation, 1) AS z,
       mood / post_count AS sentiment, baseline_sentiment, coalesce(keywords, []) AS keywords
FROM days JOIN baselines USING (subreddit, date) LEFT JOIN subjects USING (subreddit, date)
WHERE round(z, 6) >= 3
