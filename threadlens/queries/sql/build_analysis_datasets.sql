-- uses: measured_posts
SELECT id, subreddit, category, score, num_comments, created AS created_datetime, title, selftext,
       clean_title, clean_selftext, full_clean_text,
       sentiment_compound, sentiment_pos, sentiment_neg, sentiment_neu, sentiment_category
FROM measured_posts
