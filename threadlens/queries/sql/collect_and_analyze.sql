-- uses: post_draws, measured_posts
SELECT created::DATE AS date, d.category, count(*) AS post_count, avg(score) AS score,
       avg(sentiment_compound) AS sentiment_compound, avg(num_comments) AS num_comments
FROM (SELECT DISTINCT id, category FROM post_draws) d JOIN measured_posts USING (id)
GROUP BY ALL
