-- uses: judged_cases, score_sentiment
WITH verdicts AS (
    SELECT id, category, actual, model, predicted FROM judged_cases WHERE model <> 'lexicon'
    UNION
    SELECT id, category, actual, 'lexicon', sentiment_category FROM judged_cases JOIN score_sentiment USING (id)
), shared_cases AS (
    FROM verdicts
    WHERE category IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY id)
        = (SELECT 1 + count(DISTINCT model) FROM model_predictions WHERE model <> 'lexicon')
), classes AS (
    SELECT category, model, count(*) AS cases, count(*) FILTER (actual = class AND predicted = class) AS hits,
           2 * hits / nullif(2 * hits + count(*) FILTER ((actual = class) <> (predicted = class)), 0) AS f1
    FROM (SELECT *, unnest(['positive', 'negative', 'neutral']) AS class FROM shared_cases)
    GROUP BY category, model, class
)
SELECT category, model, cases, sum(hits) / cases AS accuracy, avg(f1) AS macro_f1,
       row_number() OVER (PARTITION BY category ORDER BY accuracy DESC, model)::INT AS rank
FROM classes
GROUP BY category, model, cases
