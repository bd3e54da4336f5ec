-- uses: scored_writings
WITH scoped AS (
    SELECT kind, 'all' AS scope, '' AS category, sentiment_category FROM scored_writings
    UNION ALL
    SELECT kind, 'category', category, sentiment_category FROM scored_writings WHERE category IS NOT NULL
)
SELECT kind, scope, category, sentiment_category, count(*) AS items, 100 * items / sum(items) OVER w AS percent,
       row_number() OVER (w ORDER BY sentiment_category IS NULL, items DESC, sentiment_category)::INT AS rank
FROM scoped
GROUP BY kind, scope, category, sentiment_category
WINDOW w AS (PARTITION BY kind, scope, category)
QUALIFY sentiment_category IS NOT NULL
