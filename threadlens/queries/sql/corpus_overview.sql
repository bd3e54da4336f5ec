-- uses: posts, comments
SELECT count(*) AS post_count, (SELECT count(*) FROM comments) AS comment_count,
       coalesce(list_sort(list_distinct(list(subreddit))), []) AS subreddits,
       min(created)::DATE AS first_date, max(created)::DATE AS last_date
FROM posts
