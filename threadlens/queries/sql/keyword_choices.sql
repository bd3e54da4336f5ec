-- uses: token_occurrences
SELECT id, term AS keyword, row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, min(place)) AS choice
FROM token_occurrences
WHERE kind = 'post'
GROUP BY id, term
QUALIFY choice <= 5
