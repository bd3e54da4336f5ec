-- uses: posts, keyword_choices
SELECT category, keyword, count(*) AS post_count
FROM posts JOIN keyword_choices USING (id)
WHERE category IS NOT NULL
GROUP BY ALL
