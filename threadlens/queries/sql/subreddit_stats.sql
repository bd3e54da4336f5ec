-- uses: scoped_posts
SELECT scope, category, subreddit, count(*) AS post_count, avg(score) AS avg_score,
       avg(num_comments) AS avg_comments,
       row_number() OVER (PARTITION BY scope, category ORDER BY avg_score DESC NULLS LAST, subreddit)::INT
           AS score_rank
FROM scoped_posts
WHERE subreddit IS NOT NULL
GROUP BY scope, category, subreddit
