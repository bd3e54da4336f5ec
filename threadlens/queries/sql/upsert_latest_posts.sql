-- uses: latest_snapshots
SELECT id, row_no, listing, subreddit, selftext, author, score, num_comments, collection_time
FROM latest_snapshots
