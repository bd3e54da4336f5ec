-- uses: cleaned_writings
WITH words AS (
    SELECT id, unnest(string_split(clean, ' ')) AS token
    FROM cleaned_writings
    WHERE kind = 'comment' AND clean <> ''
), logits AS (
    SELECT id, sum(coalesce(w_pos, 0)) / sqrt(count(*)) AS pos, sum(coalesce(w_neg, 0)) / sqrt(count(*)) AS neg,
           sum(coalesce(w_neu, 0)) / sqrt(count(*)) AS neu
    FROM words LEFT JOIN model_weights USING (token)
    GROUP BY id
), shares AS (
    SELECT id,
           coalesce(1 / (1 + exp(neg - pos) + exp(neu - pos)), 0) AS sentiment_pos,
           coalesce(1 / (1 + exp(pos - neg) + exp(neu - neg)), 0) AS sentiment_neg,
           coalesce(1 / (1 + exp(pos - neu) + exp(neg - neu)), 1) AS sentiment_neu
    FROM comments LEFT JOIN logits USING (id)
)
SELECT id, sentiment_pos - sentiment_neg AS sentiment_compound, sentiment_pos, sentiment_neg, sentiment_neu,
       CASE WHEN sentiment_compound >= 0.05 THEN 'positive' WHEN sentiment_compound <= -0.05 THEN 'negative'
            ELSE 'neutral' END AS sentiment_category
FROM shares
