-- uses: cleaned_writings
WITH texts AS (
    SELECT kind, id, clean FROM cleaned_writings WHERE kind = 'comment'
    UNION ALL
    SELECT kind, id,
           lower(coalesce(clean, ''))
               .regexp_replace('http[^\t-\r\x1c-\x1f\x85\p{Z}]+', '', 'g')
               .regexp_replace('[^\p{L}\p{N}_\t-\r\x1c-\x1f\x85\p{Z}]|\p{Nd}', '', 'g')
               .regexp_replace('[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g').trim(' ')
    FROM cleaned_writings WHERE kind = 'post'
), words AS (
    SELECT kind, id, unnest(list) AS word, generate_subscripts(list, 1) AS place,
           word IN ('cannot', 'gimme', 'gonna', 'gotta', 'lemme', 'wanna') AS fused
    FROM (SELECT kind, id, string_split(clean, ' ') AS list FROM texts)
), pieces AS (
    SELECT kind, id, if(fused, word[:3], word) AS piece, 2 * place AS place FROM words
    UNION ALL
    SELECT kind, id, word[4:], 2 * place + 1 FROM words WHERE fused
)
SELECT kind, id, place, coalesce(lemma, piece) AS term
FROM pieces LEFT JOIN lemmas ON form = piece
WHERE length(piece) >= 3 AND piece NOT IN (SELECT word FROM stopwords)
