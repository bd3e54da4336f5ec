-- uses: posts, daily_by_subreddit
WITH first_load AS (
    SELECT make_timestamp(floor(created_utc)::BIGINT * 1000000)::DATE AS date, subreddit, row_no
    FROM raw_posts
    WHERE abs(created_utc) <= 9223372036 AND collection_time < epoch(TIMESTAMP '2024-03-25')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no) = 1
), earlier AS (
    SELECT date, subreddit, list(row_no ORDER BY row_no) AS earlier_rows FROM first_load GROUP BY ALL
), later AS (
    SELECT created::DATE AS date, subreddit, list(row_no ORDER BY row_no) AS later_rows FROM posts GROUP BY ALL
)
SELECT d.*,
       CASE WHEN earlier_rows IS NULL THEN 'new' WHEN earlier_rows = later_rows THEN 'same' ELSE 'updated' END
           AS change
FROM daily_by_subreddit d JOIN later USING (date, subreddit) LEFT JOIN earlier USING (date, subreddit)
