-- uses: comments, enrich_comments
-- Comments with their compound and label, an unscored one counting as 0 and neutral.
SELECT comments.*, coalesce(sentiment_compound, 0) AS compound, coalesce(sentiment_category, 'neutral') AS label
FROM comments JOIN enrich_comments USING (id)
