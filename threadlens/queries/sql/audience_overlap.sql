-- uses: writings
WITH members AS (
    SELECT author, subreddit, count(*) OVER (PARTITION BY subreddit) AS authors
    FROM writings
    WHERE author NOT IN ('None', '[deleted]') AND subreddit IS NOT NULL
    GROUP BY author, subreddit
)
SELECT a.subreddit AS subreddit_a, b.subreddit AS subreddit_b, a.authors AS authors_a, b.authors AS authors_b,
       count(*) AS shared, shared / (authors_a + authors_b - shared) AS jaccard
FROM members a JOIN members b ON a.author = b.author AND a.subreddit < b.subreddit
GROUP BY a.subreddit, b.subreddit, a.authors, b.authors
