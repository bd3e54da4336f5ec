-- Each comment's first snapshot with a valid time; `created` is its UTC wall clock.
SELECT *, make_timestamp(round(created_utc * 1e6)::BIGINT) AS created,
       coalesce(parent_id = link_id, true) AS top_level
FROM raw_comments
WHERE abs(created_utc) <= 9223372036
QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no) = 1
