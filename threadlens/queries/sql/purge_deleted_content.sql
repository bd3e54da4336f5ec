WITH snapshots AS (
    SELECT 'post' AS kind, row_no, id, listing, title, selftext AS text, author, score FROM raw_posts
    UNION
    SELECT 'comment', row_no, id, listing, NULL, body, author, score FROM raw_comments
), marked AS (
    SELECT *, CASE WHEN bool_or(text = '[deleted]') OVER item THEN '[deleted]'
                   WHEN bool_or(text = '[removed]') OVER item THEN '[removed]' END AS mark
    FROM snapshots
    WINDOW item AS (PARTITION BY kind, id, CASE WHEN id IS NULL THEN row_no END)
)
SELECT kind, row_no, id, listing, mark, title, coalesce(mark, text) AS text,
       CASE WHEN mark IS NULL THEN author END AS author, score
FROM marked
