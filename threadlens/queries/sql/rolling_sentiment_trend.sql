-- uses: measured_posts
WITH days AS (
    SELECT DISTINCT category, created::DATE AS date FROM measured_posts
), fortnights AS (
    SELECT d.category, date, date - created::DATE < 7 AS recent, sentiment_compound, sentiment_category
    FROM days d JOIN measured_posts p ON p.category = d.category AND date - created::DATE BETWEEN 0 AND 13
)
SELECT category, date, count(*) FILTER (recent) AS posts_7d,
       avg(sentiment_compound) FILTER (recent) AS sentiment_7d,
       avg((sentiment_category = 'negative')::INT) FILTER (recent) AS negative_share_7d,
       count(*) FILTER (NOT recent) AS previous_posts_7d,
       avg(sentiment_compound) FILTER (NOT recent) AS previous_sentiment_7d
FROM fortnights
GROUP BY ALL
