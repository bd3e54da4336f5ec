-- uses: posts, clean_text
SELECT replace(replace(lower(category), ' & ', '_'), ' ', '_') AS category_slug, id, subreddit,
       created AS created_datetime, full_clean_text
FROM posts JOIN clean_text USING (row_no)
WHERE category IN (SELECT category FROM taxonomy)
