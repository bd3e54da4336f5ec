-- uses: comments
WITH pieces AS (
    SELECT id, unnest(list) AS piece, generate_subscripts(list, 1) AS place
    FROM (SELECT id, regexp_extract_all(body, '[^\t-\r\x1c-\x1f\x85\p{Z}]+') AS list FROM comments)
), words AS (
    SELECT id, place,
           if(token IS NULL, regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g'), piece) AS word,
           regexp_matches(word, '\p{Lu}') AND NOT regexp_matches(word, '\p{Ll}') AS shouted
    FROM pieces LEFT JOIN lexicon ON token = lower(piece)
), entries AS (
    SELECT id, word, place, kind,
           if(shouted AND NOT bool_and(shouted) OVER (PARTITION BY id), 0.733, 0)::DOUBLE AS shout,
           valence + sign(valence) * shout AS v0,
           if(kind = 'degree', valence + shout, 0) AS step, if(kind = 'negator', valence, 1)::DOUBLE AS factor
    FROM words LEFT JOIN lexicon ON token = lower(word)
    WHERE length(word) > 1
), contexts AS (
    SELECT *, lag(step, 1, 0) OVER w AS step1, lag(step, 2, 0) OVER w AS step2, lag(step, 3, 0) OVER w AS step3,
           lag(factor, 1, 1) OVER w AS factor1, lag(factor, 2, 1) OVER w AS factor2,
           lag(factor, 3, 1) OVER w AS factor3,
           min(place) FILTER (lower(word) = 'but') OVER (PARTITION BY id) AS but
    FROM entries
    WINDOW w AS (PARTITION BY id ORDER BY place)
), word_values AS (
    SELECT id,
           (v0 + if(v0 < 0, -1, 1) * step1) * factor1 AS v1,
           (v1 + if(v1 < 0, -1, 1) * step2 * 0.95) * factor2 AS v2,
           (v2 + if(v2 < 0, -1, 1) * step3 * 0.9) * factor3 AS v3,
           if(kind = 'sentiment', v3, 0) * CASE WHEN place < but THEN 0.5 WHEN place > but THEN 1.5 ELSE 1 END AS v
    FROM contexts
), sums AS (
    SELECT id, round(sum(v), 10) AS total, round(sum(if(v > 0, v + 1, 0)), 10) AS plus,
           round(sum(if(v < 0, 1 - v, 0)), 10) AS minus, count(*) FILTER (v = 0) AS neu
    FROM word_values
    GROUP BY id
), emphasized AS (
    SELECT id, body, neu, len(regexp_extract_all(body, '\?')) AS questions,
           0.292 * least(len(regexp_extract_all(body, '!')), 4)
               + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN 0.18 * questions ELSE 0 END AS emphasis,
           total + sign(total) * emphasis AS s,
           plus + if(plus > minus, emphasis, 0) AS pos, minus + if(minus > plus, emphasis, 0) AS neg
    FROM comments LEFT JOIN sums USING (id)
)
SELECT id,
       coalesce(round(s / sqrt(s * s + 15), 4), 0) AS sentiment_compound,
       coalesce(pos / (pos + neg + neu), 0) AS sentiment_pos,
       coalesce(neg / (pos + neg + neu), 0) AS sentiment_neg,
       coalesce(neu / (pos + neg + neu), if(body <> '', 0, 1)) AS sentiment_neu,
       CASE WHEN sentiment_compound >= 0.05 THEN 'positive' WHEN sentiment_compound <= -0.05 THEN 'negative'
            ELSE 'neutral' END AS sentiment_category
FROM emphasized
