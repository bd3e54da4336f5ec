-- uses: writings
SELECT kind, id, nullif(nullif(text, '[deleted]'), '[removed]') AS text,
       coalesce(writings.text IN ('[deleted]', '[removed]'), false) AS is_deleted
FROM writings
