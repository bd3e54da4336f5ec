-- uses: comments
SELECT id,
       body.regexp_replace('\[([^\[\]]*)\]\([^()]*\)', '\1', 'g')
           .regexp_replace('(?m)^((>|&gt;) *)+', '', 'g')
           .regexp_replace('&#?[A-Za-z0-9]+;', '', 'g') AS plain_body,
       lower(coalesce(plain_body, ''))
           .regexp_replace('http[^\t-\r\x1c-\x1f\x85\p{Z}]+', '', 'g')
           .regexp_replace('[^\p{L}\p{N}_\t-\r\x1c-\x1f\x85\p{Z}]|\p{Nd}', '', 'g')
           .regexp_replace('[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g').trim(' ') AS clean_body
FROM comments
