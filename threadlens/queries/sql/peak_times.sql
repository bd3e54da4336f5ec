-- uses: posting_volume
SELECT scope, category, h.slot AS peak_hour, h.post_count AS peak_hour_posts,
       d.day_of_week AS most_active_day, d.post_count AS most_active_day_posts
FROM posting_volume h JOIN posting_volume d USING (scope, category, rank)
WHERE rank = 1 AND h.unit = 'hour' AND d.unit = 'weekday'
UNION ALL
SELECT 'all', '', 0, 0, 'N/A', 0 WHERE NOT EXISTS (FROM posts)
