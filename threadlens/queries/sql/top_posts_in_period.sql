-- uses: posts
WITH periods (period, hours) AS (
    VALUES ('hour', 1), ('day', 24), ('week', 7 * 24), ('month', 30 * 24), ('year', 365 * 24), ('all', NULL)
), aged AS (
    SELECT *, epoch(TIMESTAMP '2024-03-28 20:00:00') - created_utc AS age FROM posts WHERE subreddit IS NOT NULL
)
SELECT period, id, subreddit,
       row_number() OVER (PARTITION BY period, subreddit ORDER BY score DESC NULLS LAST, id)::INT AS rank,
       score, created AS created_datetime
FROM aged JOIN periods ON age >= 0 AND (hours IS NULL OR age < hours * 3600)
QUALIFY rank <= 166
