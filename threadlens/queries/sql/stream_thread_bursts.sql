-- uses: comments
WITH gaps AS (
    SELECT *, created_utc - lag(created_utc) OVER (PARTITION BY post_id ORDER BY created_utc) AS gap
    FROM comments
    WHERE post_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY post_id ORDER BY created_utc) AS burst FROM gaps
)
SELECT post_id, min(created) AS burst_start, max(created) AS burst_end, count(*) AS comment_count,
       coalesce(sum(score), 0)::BIGINT AS total_score
FROM numbered
GROUP BY post_id, burst
