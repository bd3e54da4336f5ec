-- uses: comments, enrich_comments
WITH counted AS (
    SELECT author, subreddit, sentiment_compound,
           count(DISTINCT c.post_id) OVER (PARTITION BY author, clean_body) >= 5 AS canned
    FROM comments c JOIN enrich_comments USING (id)
    WHERE clean_body IS NOT NULL AND body NOT IN ('[deleted]', '[removed]')
), judged AS (
    SELECT *, coalesce(author NOT IN ('None', '[deleted]'), false)
              AND avg(canned::INT) OVER (PARTITION BY author) >= 0.5 AS automated
    FROM counted
)
SELECT subreddit, count(*) AS comment_count, count(*) FILTER (automated) AS automated_count,
       coalesce(list_sort(list(DISTINCT author) FILTER (automated)), []) AS automated_authors,
       avg(sentiment_compound) AS sentiment_all, avg(sentiment_compound) FILTER (NOT automated) AS sentiment_human
FROM judged
WHERE subreddit IS NOT NULL
GROUP BY subreddit
