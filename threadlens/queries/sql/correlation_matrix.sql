-- uses: measured_posts
WITH features AS (
    SELECT unnest(['score', 'num_comments', 'upvote_ratio', 'title_length', 'selftext_length', 'total_length',
                   'sentiment_compound']) AS name
), observations AS (
    UNPIVOT (
        SELECT id, score, num_comments, upvote_ratio, title_length, selftext_length, total_length,
               sentiment_compound
        FROM measured_posts
    ) ON COLUMNS(* EXCLUDE (id))
), pairs AS (
    SELECT a.name AS x, b.name AS y, count(*) AS n, corr(a.value, b.value) AS r
    FROM observations a JOIN observations b USING (id)
    WHERE isfinite(a.value) AND isfinite(b.value)
    GROUP BY ALL
)
SELECT x, y, coalesce(n, 0) AS n, if(isfinite(r), r, NULL) AS r
FROM (SELECT a.name AS x, b.name AS y FROM features a, features b) LEFT JOIN pairs USING (x, y)
