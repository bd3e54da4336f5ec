-- uses: measured_posts, post_keywords, assign_category
SELECT id, title_length, selftext_length, total_length,
       dayname(created) AS day_of_week, hour(created)::INT AS hour_of_day, monthname(created) AS month,
       year(created)::INT AS year, isodow(created) >= 6 AS is_weekend,
       sentiment_compound, sentiment_pos, sentiment_neg, sentiment_neu, sentiment_category,
       clean_title, clean_selftext, full_clean_text AS combined_text, top_keywords, assign_category.category
FROM measured_posts JOIN post_keywords USING (id) JOIN assign_category USING (id)
