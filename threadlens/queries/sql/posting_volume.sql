-- uses: scoped_posts
WITH slots AS (
    SELECT scope, category, 'hour' AS unit, hour(created)::INT AS slot, NULL AS day_of_week FROM scoped_posts
    UNION ALL
    SELECT scope, category, 'weekday', isodow(created)::INT, dayname(created) FROM scoped_posts
)
SELECT *, count(*) AS post_count,
       row_number() OVER (PARTITION BY scope, category, unit ORDER BY post_count DESC, slot)::INT AS rank
FROM slots
GROUP BY scope, category, unit, slot, day_of_week
