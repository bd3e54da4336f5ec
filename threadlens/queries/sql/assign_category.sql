-- uses: posts, listed_communities
SELECT id, subreddit,
       coalesce(listed_category, posts.category, 'Unknown') AS category,
       coalesce(exact_category, posts.category, 'Unknown') AS category_exact_case,
       coalesce(listed_category, posts.category, 'Unknown') IS DISTINCT FROM posts.category AS changed
FROM posts
LEFT JOIN listed_communities ON community = lower(subreddit)
LEFT JOIN (
    SELECT subreddit, first(category ORDER BY category_ord, subreddit_ord) AS exact_category
    FROM taxonomy
    GROUP BY ALL
) USING (subreddit)
