-- uses: scored_writings
SELECT author, count(*) FILTER (kind = 'post') AS post_count, count(*) FILTER (kind = 'comment') AS comment_count,
       count(DISTINCT subreddit) AS subreddit_count, coalesce(sum(score), 0)::BIGINT AS total_score,
       count(DISTINCT created::DATE) AS active_days, min(created)::DATE AS first_date,
       max(created)::DATE AS last_date, avg(coalesce(sentiment_compound, 0)) AS avg_sentiment
FROM scored_writings
WHERE author NOT IN ('None', '[deleted]')
GROUP BY author
