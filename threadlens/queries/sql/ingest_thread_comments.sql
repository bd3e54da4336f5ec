-- uses: parsed_dumps, ingest_thread_posts
WITH items AS (
    SELECT dump_id, unnest(list) AS item, generate_subscripts(list, 1)::INT AS position,
           try_cast(item ->> 'created_utc' AS DOUBLE) AS seconds
    FROM (SELECT dump_id, json_extract(thread, '$.top_comments[*]')[:10] AS list FROM parsed_dumps)
)
SELECT dump_id, position, listing, item ->> 'id' AS id, item ->> 'body' AS body,
       try_cast(item ->> 'score' AS BIGINT) AS score, seconds AS created_utc,
       coalesce(item ->> 'author', 'None') AS author, p.id AS post_id, subreddit, category,
       make_timestamp(round(if(abs(seconds) <= 9223372036, seconds, NULL) * 1e6)::BIGINT) AS created_datetime
FROM items JOIN ingest_thread_posts p USING (dump_id)
