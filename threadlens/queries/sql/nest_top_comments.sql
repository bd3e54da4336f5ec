-- uses: posts, comments
WITH threads AS (
    SELECT post_id,
           list(struct_pack(id, body, score, created_utc, author) ORDER BY score DESC NULLS LAST, id) AS thread
    FROM comments
    WHERE top_level
    GROUP BY post_id
)
SELECT id AS post_id, coalesce(len(thread), 0) AS top_level_count, coalesce(thread[:10], []) AS top_comments
FROM posts LEFT JOIN threads ON post_id = id
