-- uses: measured_posts, keyword_choices, peak_times
WITH covered AS (
    FROM measured_posts WHERE category IN (SELECT category FROM taxonomy)
), listed AS (
    SELECT p.* REPLACE (lower(p.subreddit) AS subreddit)
    FROM covered p SEMI JOIN taxonomy t ON t.category = p.category AND lower(t.subreddit) = lower(p.subreddit)
)
SELECT category, subreddit, unnest(['posts', 'avg_score', 'avg_comments']) AS metric, '' AS item,
       NULL::INT AS rank, unnest([count(*), avg(score), avg(num_comments)]) AS value
FROM (SELECT * REPLACE ('' AS subreddit) FROM covered UNION ALL FROM listed) GROUP BY category, subreddit
UNION ALL
SELECT category, '', 'peak_hour', '', NULL, peak_hour
FROM peak_times WHERE scope = 'category' AND category IN (SELECT category FROM taxonomy)
UNION ALL
SELECT category, '', 'sentiment', sentiment_category, NULL,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY category)
FROM covered GROUP BY category, sentiment_category
UNION ALL
SELECT category, '', 'weekday', dayname(created), NULL, count(*) FROM covered GROUP BY category, dayname(created)
UNION ALL
SELECT category, subreddit, 'keyword', keyword,
       row_number() OVER (PARTITION BY category, subreddit ORDER BY count(*) DESC, keyword)::INT AS rank, count(*)
FROM listed JOIN keyword_choices USING (id) GROUP BY category, subreddit, keyword
QUALIFY rank <= 10
UNION ALL
SELECT category, subreddit, 'top_post', id,
       row_number() OVER (PARTITION BY category, subreddit ORDER BY score DESC NULLS LAST, id)::INT AS rank, score
FROM listed
QUALIFY rank <= 3
