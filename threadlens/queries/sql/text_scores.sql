-- uses: cleaned_writings
-- The scores of every cleaned text that isn't empty.
WITH words AS (
    SELECT source, id, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM (SELECT kind AS source, id, string_split(clean, ' ') AS list FROM cleaned_writings)
), entries AS (
    SELECT source, id, word, place, kind, valence::DOUBLE AS v0,
           if(kind = 'degree', v0, 0) AS step, if(kind = 'negator', v0, 1) AS factor
    FROM words LEFT JOIN lexicon ON token = word
    WHERE length(word) > 1
), contexts AS (
    SELECT *, lag(step, 1, 0) OVER w AS step1, lag(step, 2, 0) OVER w AS step2, lag(step, 3, 0) OVER w AS step3,
           lag(factor, 1, 1) OVER w AS factor1, lag(factor, 2, 1) OVER w AS factor2,
           lag(factor, 3, 1) OVER w AS factor3,
           min(place) FILTER (word = 'but') OVER (PARTITION BY source, id) AS but
    FROM entries
    WINDOW w AS (PARTITION BY source, id ORDER BY place)
), word_values AS (
    SELECT source, id,
           (v0 + if(v0 < 0, -1, 1) * step1) * factor1 AS v1,
           (v1 + if(v1 < 0, -1, 1) * step2 * 0.95) * factor2 AS v2,
           (v2 + if(v2 < 0, -1, 1) * step3 * 0.9) * factor3 AS v3,
           if(kind = 'sentiment', v3, 0) * CASE WHEN place < but THEN 0.5 WHEN place > but THEN 1.5 ELSE 1 END AS v
    FROM contexts
), sums AS (
    SELECT source AS kind, id, sum(v) AS s, sum(if(v > 0, v + 1, 0)) AS pos, sum(if(v < 0, 1 - v, 0)) AS neg,
           count(*) FILTER (v = 0) AS neu
    FROM word_values
    GROUP BY ALL
)
SELECT kind, id,
       coalesce(round(s / sqrt(s * s + 15), 4), 0) AS sentiment_compound,
       coalesce(pos / (pos + neg + neu), 0) AS sentiment_pos,
       coalesce(neg / (pos + neg + neu), 0) AS sentiment_neg,
       coalesce(neu / (pos + neg + neu), 0) AS sentiment_neu,
       CASE WHEN sentiment_compound >= 0.05 THEN 'positive' WHEN sentiment_compound <= -0.05 THEN 'negative'
            ELSE 'neutral' END AS sentiment_category
FROM cleaned_writings LEFT JOIN sums USING (kind, id)
WHERE clean <> ''
