-- uses: post_draws, score_sentiment, post_keywords, collect_listing_comments
SELECT d.*, sentiment_compound, top_keywords,
       (SELECT count(*) FROM collect_listing_comments c WHERE c.listing = d.listing AND c.post_id = d.id)::INT
           AS comment_count
FROM post_draws d JOIN score_sentiment USING (id) JOIN post_keywords USING (id)
