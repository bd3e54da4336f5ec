-- uses: keyword_choices, score_sentiment, comment_moods
WITH of_posts AS (
    SELECT keyword, count(*) AS post_count, avg(sentiment_compound) AS post_sentiment
    FROM keyword_choices JOIN score_sentiment USING (id)
    GROUP BY keyword
), of_comments AS (
    SELECT keyword, count(*) AS comment_count, avg(compound) AS comment_sentiment
    FROM keyword_choices k JOIN comment_moods ON post_id = k.id
    GROUP BY keyword
)
SELECT * REPLACE (coalesce(comment_count, 0) AS comment_count) FROM of_posts LEFT JOIN of_comments USING (keyword)
