-- uses: latest_snapshots
SELECT subreddit, row_number() OVER (PARTITION BY subreddit ORDER BY score DESC NULLS LAST, id)::INT AS rank,
       id, title, score, num_comments
FROM latest_snapshots
WHERE subreddit IS NOT NULL
QUALIFY rank <= 3
