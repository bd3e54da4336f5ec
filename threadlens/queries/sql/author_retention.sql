-- uses: writings
WITH dated AS (
    SELECT subreddit, author, date_trunc('week', created)::DATE AS week,
           min(week) OVER (PARTITION BY subreddit, author) AS cohort_week
    FROM writings
    WHERE subreddit IS NOT NULL AND author NOT IN ('None', '[deleted]')
), cohorts AS (
    SELECT subreddit, cohort_week, count(DISTINCT author) AS cohort_size FROM dated GROUP BY ALL
)
SELECT subreddit, cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, cohort_size,
       count(DISTINCT author) AS active_authors, count(*) AS contributions, active_authors / cohort_size AS retention
FROM dated JOIN cohorts USING (subreddit, cohort_week)
GROUP BY subreddit, cohort_week, week, cohort_size
