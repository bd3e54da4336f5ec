-- uses: writings, text_scores
FROM writings LEFT JOIN text_scores USING (kind, id)
