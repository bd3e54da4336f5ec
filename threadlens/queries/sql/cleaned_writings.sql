-- uses: posts, comments, clean_text
SELECT 'post' AS kind, id, full_clean_text AS clean FROM posts JOIN clean_text USING (row_no)
UNION ALL
SELECT 'comment', id,
       lower(coalesce(body, ''))
           .regexp_replace('http[^\t-\r\x1c-\x1f\x85\p{Z}]+', '', 'g')
           .regexp_replace('[^\p{L}\p{N}_\t-\r\x1c-\x1f\x85\p{Z}]|\p{Nd}', '', 'g')
           .regexp_replace('[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g').trim(' ')
FROM comments
