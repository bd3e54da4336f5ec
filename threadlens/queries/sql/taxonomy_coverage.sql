-- uses: posts
SELECT row_number() OVER (ORDER BY category_ord, subreddit_ord)::INT AS position, category, subreddit,
       (SELECT count(*) FROM posts p WHERE p.category = t.category) AS category_posts,
       (SELECT count(*) FROM posts p WHERE lower(p.subreddit) = lower(t.subreddit)) AS subreddit_posts,
       (SELECT count(*) FROM posts p WHERE p.category = t.category AND lower(p.subreddit) = lower(t.subreddit))
           AS pair_posts,
       (SELECT count(*) FROM posts p WHERE p.subreddit = t.subreddit) AS exact_case_posts
FROM taxonomy t
