-- uses: judged_cases
WITH classes AS (
    SELECT model, subreddit, class, count(*) AS cases,
           count(*) FILTER (actual = class AND predicted = class) AS hits,
           2 * hits / nullif(2 * hits + count(*) FILTER ((actual = class) <> (predicted = class)), 0) AS f1
    FROM (SELECT *, unnest(['positive', 'negative', 'neutral']) AS class FROM judged_cases)
    WHERE model IS NOT NULL AND subreddit IS NOT NULL
    GROUP BY model, subreddit, class
)
SELECT model, subreddit, cases, max(f1) FILTER (class = 'positive') AS f1_positive,
       max(f1) FILTER (class = 'negative') AS f1_negative, max(f1) FILTER (class = 'neutral') AS f1_neutral,
       avg(f1) AS macro_f1
FROM classes
GROUP BY ALL
