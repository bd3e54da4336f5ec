-- uses: judged_cases
SELECT model, subreddit, count(*) AS cases, count(*) FILTER (predicted = actual) AS correct,
       correct / cases AS accuracy
FROM judged_cases
WHERE model IS NOT NULL AND subreddit IS NOT NULL
GROUP BY model, subreddit
