-- uses: measured_posts, post_draws
WITH population AS (
    SELECT id, lower(subreddit) AS community,
           unnest(['score', 'num_comments', 'total_length', 'sentiment_compound']) AS measure,
           unnest([score::DOUBLE, num_comments, total_length, sentiment_compound]) AS x
    FROM measured_posts WHERE created <= TIMESTAMP '2024-03-28 20:00:00'
), drawn AS (
    SELECT DISTINCT id, lower(subreddit) AS community, unnest([listing, 'combined']) AS listing FROM post_draws
), marked AS (
    SELECT community, listing, measure, x, if(drawn.id IS NULL, NULL, x) AS sampled
    FROM population JOIN (SELECT DISTINCT community, listing FROM drawn) USING (community)
    LEFT JOIN drawn USING (community, listing, id)
), shares AS (
    SELECT *, count(sampled) OVER up_to / nullif(count(sampled) OVER whole, 0)
              - count(x) OVER up_to / nullif(count(x) OVER whole, 0) AS gap
    FROM marked
    WINDOW whole AS (PARTITION BY community, listing, measure), up_to AS (whole ORDER BY x)
)
SELECT community AS subreddit, listing, measure, count(sampled) AS sample_count, count(x) AS population_count,
       avg(sampled) AS sample_mean, avg(x) AS population_mean, max(abs(gap)) AS distance
FROM shares
GROUP BY ALL
