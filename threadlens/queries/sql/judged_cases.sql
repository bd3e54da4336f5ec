-- uses: posts
-- Each model's latest verdict on each post with a truth, or one row without a model if it has none.
WITH truths AS (
    SELECT post_id AS id, last(label ORDER BY label_id) AS actual
    FROM hand_labels
    WHERE label IN ('positive', 'negative', 'neutral')
    GROUP BY ALL
), verdicts AS (
    SELECT post_id AS id, model, last(predicted ORDER BY prediction_id) AS predicted
    FROM model_predictions
    GROUP BY ALL
)
SELECT id, subreddit, category, actual, model, coalesce(predicted, 'none') AS predicted
FROM posts JOIN truths USING (id) LEFT JOIN verdicts USING (id)
