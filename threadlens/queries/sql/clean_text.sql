SELECT row_no,
       lower(coalesce(title, ''))
           .regexp_replace('http[^\t-\r\x1c-\x1f\x85\p{Z}]+', '', 'g')
           .regexp_replace('[^\p{L}\p{N}_\t-\r\x1c-\x1f\x85\p{Z}]|\p{Nd}', '', 'g')
           .regexp_replace('[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g').trim(' ') AS clean_title,
       lower(coalesce(selftext, ''))
           .regexp_replace('http[^\t-\r\x1c-\x1f\x85\p{Z}]+', '', 'g')
           .regexp_replace('[^\p{L}\p{N}_\t-\r\x1c-\x1f\x85\p{Z}]|\p{Nd}', '', 'g')
           .regexp_replace('[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g').trim(' ') AS clean_selftext,
       clean_title || ' ' || clean_selftext AS full_clean_text
FROM (SELECT DISTINCT row_no, title, selftext FROM raw_posts)
