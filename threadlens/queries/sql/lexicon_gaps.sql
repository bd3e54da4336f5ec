-- uses: judged_cases, cleaned_writings
WITH judged AS (
    SELECT id, actual, avg((actual = 'positive')::INT) OVER () AS usual_share
    FROM (SELECT DISTINCT id, actual FROM judged_cases WHERE actual <> 'neutral')
), uses AS (
    SELECT DISTINCT judged.*, unnest(string_split(clean, ' ')) AS token
    FROM judged JOIN cleaned_writings USING (id)
    WHERE kind = 'post'
), counts AS (
    SELECT token, count(*) FILTER (actual = 'positive') AS positive_posts,
           count(*) FILTER (actual = 'negative') AS negative_posts,
           count(*) * min(usual_share) AS usual_positive, count(*) * (1 - min(usual_share)) AS usual_negative
    FROM uses
    WHERE token <> '' AND token NOT IN (SELECT token FROM lexicon UNION SELECT word FROM stopwords)
    GROUP BY token
    HAVING count(*) >= 10
), tested AS (
    SELECT *,
           greatest(if(positive_posts > 0, positive_posts * ln(positive_posts / usual_positive), 0)
                    + if(negative_posts > 0, negative_posts * ln(negative_posts / usual_negative), 0), 0) AS divergence,
           2 * exp(-divergence) AS chance
    FROM counts
), passed AS (
    SELECT floor(8 * log2(greatest(chance, 1e-30))) AS step, max(chance) AS highest
    FROM tested
    GROUP BY step
    QUALIFY highest <= 0.1 * sum(count(*)) OVER (ORDER BY step) / sum(count(*)) OVER ()
)
SELECT token, positive_posts, negative_posts, sign(positive_posts - usual_positive) * sqrt(2 * divergence) AS evidence,
       chance
FROM tested
WHERE chance <= (SELECT max(highest) FROM passed)
