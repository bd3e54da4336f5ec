WITH snapshots AS (
    SELECT *, [coalesce(title, ''), coalesce(selftext, '')] AS texts, to_timestamp(collection_time) AS fetched,
           coalesce(selftext IN ('[deleted]', '[removed]'), false) AS is_deleted
    FROM raw_posts
    WHERE abs(created_utc) <= 9223372036 AND abs(collection_time) <= 9223372036
    QUALIFY row_number() OVER (PARTITION BY id, collection_time ORDER BY row_no DESC) = 1
)
SELECT id, (row_number() OVER timeline)::INT AS version, row_no, fetched AS valid_from,
       lead(fetched) OVER timeline AS valid_to, score, num_comments, score - lag(score) OVER timeline AS score_change,
       num_comments - lag(num_comments) OVER timeline AS comment_change,
       score_change * 3600 / (collection_time - lag(collection_time) OVER timeline) AS score_per_hour,
       CASE WHEN version = 1 THEN NULL
            WHEN texts = lag(texts) OVER timeline THEN 'same'
            WHEN is_deleted THEN 'deleted'
            WHEN lag(is_deleted) OVER timeline THEN 'restored'
            ELSE 'edited' END AS text_change
FROM snapshots
WINDOW timeline AS (PARTITION BY id ORDER BY collection_time)
