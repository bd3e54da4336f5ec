-- uses: text_scores
SELECT * EXCLUDE (kind) FROM text_scores WHERE kind = 'post'
