-- uses: posts, keyword_choices
WITH weekly AS (
    SELECT category, date_trunc('week', created)::DATE AS week_start, keyword, count(*) AS post_count
    FROM posts JOIN keyword_choices USING (id)
    WHERE category IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT w.*, coalesce(b.post_count, 0) AS previous_count, (w.post_count + 1) / (previous_count + 1) AS growth
    FROM weekly w
    LEFT JOIN weekly b ON b.category = w.category AND b.keyword = w.keyword AND b.week_start = w.week_start - 7
)
SELECT category, week_start,
       row_number() OVER (PARTITION BY category, week_start ORDER BY growth DESC, post_count DESC, keyword)::INT
           AS rank,
       keyword, post_count, previous_count, growth
FROM compared
WHERE post_count >= 2 AND post_count > previous_count
QUALIFY rank <= 10
