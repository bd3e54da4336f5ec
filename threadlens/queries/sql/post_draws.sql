-- uses: posts, listed_communities
WITH listings (drawn_for, days, quota) AS (
    VALUES ('latest', NULL, 500), ('this_week', 7, 166), ('this_month', 30, 166), ('all_time', NULL, 166)
), aged AS (
    SELECT *, epoch(TIMESTAMP '2024-03-28 20:00:00') - created_utc AS age
    FROM posts JOIN listed_communities ON community = lower(subreddit)
)
SELECT drawn_for AS listing, id,
       row_number() OVER (
           PARTITION BY drawn_for, community
           ORDER BY if(drawn_for = 'latest', created_utc, score) DESC NULLS LAST, id
       )::INT AS rank,
       subreddit, score, listed_category AS category
FROM aged JOIN listings ON age >= 0 AND (days IS NULL OR age < days * 86400)
QUALIFY rank <= quota
