-- uses: scored_writings
SELECT kind, category, count(*) AS labelled,
       avg((sentiment_category = 'negative')::INT) AS negative,
       avg((sentiment_category = 'neutral')::INT) AS neutral,
       avg((sentiment_category = 'positive')::INT) AS positive
FROM scored_writings
WHERE category IS NOT NULL AND sentiment_category IS NOT NULL
GROUP BY ALL
