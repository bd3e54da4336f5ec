FROM raw_posts
WHERE abs(created_utc) <= 9223372036
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY nullif(collection_time, 'NaN'::DOUBLE) DESC NULLS LAST, row_no DESC
) = 1
