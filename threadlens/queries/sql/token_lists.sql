-- uses: cleaned_writings, token_occurrences
SELECT kind, id, clean, coalesce(tokens, []) AS processed_tokens
FROM cleaned_writings
LEFT JOIN (SELECT kind, id, list(term ORDER BY place) AS tokens FROM token_occurrences GROUP BY ALL)
    USING (kind, id)
