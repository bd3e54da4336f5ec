-- uses: writings, token_occurrences
WITH counts AS (
    SELECT subreddit, term, count(*) AS occurrences,
           sum(occurrences) OVER (PARTITION BY term)::BIGINT AS total_occurrences,
           occurrences / (total_occurrences + 10) AS concentration
    FROM writings JOIN token_occurrences USING (kind, id)
    WHERE subreddit IS NOT NULL
    GROUP BY subreddit, term
)
SELECT subreddit,
       row_number() OVER (PARTITION BY subreddit ORDER BY concentration DESC, occurrences DESC, term)::INT AS rank,
       term, occurrences, total_occurrences, concentration
FROM counts
QUALIFY rank <= 10
