-- uses: comments
WITH RECURSIVE descent AS (
    SELECT id, id AS root_id, 0 AS depth, if(top_level, 'complete', 'broken') AS status
    FROM comments
    WHERE top_level OR parent_id NOT IN (SELECT 't1_' || id FROM comments)
    UNION ALL
    SELECT c.id, root_id, depth + 1, status
    FROM descent d JOIN comments c ON c.parent_id = 't1_' || d.id AND NOT c.top_level
)
SELECT id, root_id, depth, coalesce(status, 'cycle') AS status,
       nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS tree_size
FROM comments LEFT JOIN descent USING (id)
