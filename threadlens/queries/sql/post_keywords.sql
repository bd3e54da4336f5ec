-- uses: posts, keyword_choices
SELECT id, string_agg(keyword, ', ' ORDER BY choice) AS top_keywords
FROM posts LEFT JOIN keyword_choices USING (id)
GROUP BY id
