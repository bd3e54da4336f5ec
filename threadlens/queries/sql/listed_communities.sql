SELECT lower(subreddit) AS community, first(category ORDER BY category_ord, subreddit_ord) AS listed_category
FROM taxonomy
GROUP BY ALL
