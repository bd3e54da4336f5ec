-- uses: posts, enrich_posts
SELECT id, row_no, created AS created_datetime, e.category, total_length, hour_of_day,
       sentiment_compound, sentiment_category, top_keywords
FROM posts JOIN enrich_posts e USING (id)
