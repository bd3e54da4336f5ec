-- uses: posts, comment_moods
SELECT p.id AS post_id, count(c.id) AS comment_count, coalesce(avg(compound), 0) AS avg_sentiment,
       coalesce(100 * avg((label = 'positive')::INT), 0) AS pos_percentage,
       coalesce(100 * avg((label = 'negative')::INT), 0) AS neg_percentage,
       coalesce(100 * avg((label = 'neutral')::INT), 0) AS neu_percentage
FROM posts p LEFT JOIN comment_moods c ON c.post_id = p.id
GROUP BY p.id
