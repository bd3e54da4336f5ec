-- uses: measured_posts, comment_moods
WITH pairs AS (
    SELECT p.category, p.sentiment_category AS post_label, p.id, compound, label,
           count(*) OVER (PARTITION BY p.id) AS thread_size
    FROM measured_posts p JOIN comment_moods c ON c.post_id = p.id
    WHERE p.category IS NOT NULL
)
SELECT category, post_label, count(DISTINCT id) AS post_count, count(*) AS comment_count,
       avg(compound) AS avg_comment_sentiment,
       sum(compound / thread_size) / count(DISTINCT id) AS avg_thread_sentiment,
       avg((label = post_label)::INT) AS agreement
FROM pairs
GROUP BY ALL
