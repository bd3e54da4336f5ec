-- uses: posts, comments
WITH raw_rows AS (
    SELECT 'post' AS kind, listing, row_no, created_utc, subreddit, score, false AS orphan,
           row_no IN (SELECT row_no FROM posts) AS is_kept
    FROM raw_posts
    UNION ALL
    SELECT 'comment', listing, row_no, created_utc, subreddit, score,
           post_id IS NULL OR post_id NOT IN (SELECT id FROM posts), row_no IN (SELECT row_no FROM comments)
    FROM raw_comments
)
SELECT kind, listing, count(*) AS row_count, count(*) - count(DISTINCT row_no) AS repeated,
       count(DISTINCT row_no) FILTER (created_utc IS NULL OR abs(created_utc) > 9223372036) AS bad_time,
       count(DISTINCT row_no) FILTER (abs(created_utc) <= 9223372036 AND NOT is_kept) AS superseded,
       count(DISTINCT row_no) FILTER (is_kept) AS kept,
       count(DISTINCT row_no) FILTER (is_kept AND subreddit IS NULL) AS no_subreddit,
       count(DISTINCT row_no) FILTER (is_kept AND score IS NULL) AS no_score,
       count(DISTINCT row_no) FILTER (is_kept AND orphan) AS orphans
FROM raw_rows
GROUP BY ALL
