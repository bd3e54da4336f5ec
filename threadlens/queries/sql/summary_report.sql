-- uses: measured_posts, corpus_overview, peak_times
WITH members AS (
    SELECT 'category' AS section, category AS name, * FROM measured_posts
    WHERE category IN (SELECT category FROM taxonomy)
    UNION ALL
    SELECT 'subreddit', lower(subreddit), * FROM measured_posts
    WHERE lower(subreddit) IN (SELECT lower(subreddit) FROM taxonomy)
), peaks AS (
    FROM peak_times WHERE scope = 'all' OR category IN (SELECT category FROM taxonomy)
)
SELECT 'overall' AS section, '' AS name, unnest(['posts', 'comments', 'first_date', 'last_date']) AS metric,
       unnest([post_count, comment_count])::DOUBLE AS value,
       unnest([NULL, NULL, first_date, last_date])::VARCHAR AS detail
FROM corpus_overview
UNION ALL
SELECT if(scope = 'all', 'overall', scope), category, 'peak_hour', peak_hour, NULL FROM peaks
UNION ALL
SELECT scope, category, 'most_active_day', NULL, most_active_day FROM peaks WHERE scope = 'category'
UNION ALL
SELECT 'sentiment', sentiment_category, 'posts', count(*), NULL FROM measured_posts GROUP BY sentiment_category
UNION ALL
SELECT 'sentiment', sentiment_category, 'percent', 100 * count(*) / sum(count(*)) OVER (), NULL
FROM measured_posts GROUP BY sentiment_category
UNION ALL
SELECT 'weekday', dayname(created), 'posts', count(*), NULL FROM measured_posts GROUP BY dayname(created)
UNION ALL
SELECT section, name, unnest(['posts', 'avg_score', 'avg_comments']),
       unnest([count(*), avg(score), avg(num_comments)]), NULL
FROM members GROUP BY section, name
UNION ALL
SELECT section, name, sentiment_category || '_percent',
       100 * count(*) / sum(count(*)) OVER (PARTITION BY name), NULL
FROM members WHERE section = 'category' GROUP BY section, name, sentiment_category
UNION ALL
SELECT section, name, 'top_post', score, coalesce(regexp_replace(title, '[^\x00-\x7F]', '?', 'g'), 'Untitled')
FROM members WHERE score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY section, name ORDER BY score DESC, id) = 1
