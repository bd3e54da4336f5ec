-- uses: posts
SELECT id, subreddit, age AS age_seconds,
       if(subreddit IS NULL, NULL, (age - min(age) OVER w) / nullif(max(age) OVER w - min(age) OVER w, 0))
           AS age_normalized
FROM (SELECT *, if(isfinite(collection_time), collection_time - created_utc, NULL) AS age FROM posts)
WINDOW w AS (PARTITION BY subreddit)
