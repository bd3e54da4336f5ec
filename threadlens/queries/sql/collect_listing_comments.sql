-- uses: post_draws, comments, enrich_comments
SELECT d.listing, c.id, c.post_id,
       row_number() OVER (PARTITION BY d.listing, d.id ORDER BY c.score DESC NULLS LAST, c.id)::INT AS rank,
       d.subreddit, d.category, c.score, created AS created_datetime,
       clean_body, comment_length, sentiment_compound, sentiment_category
FROM comments c
JOIN enrich_comments e ON e.id = c.id
JOIN (SELECT * EXCLUDE (rank) FROM post_draws) d ON d.id = c.post_id
WHERE top_level AND created <= TIMESTAMP '2024-03-28 20:00:00'
QUALIFY rank <= 10
