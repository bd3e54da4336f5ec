-- uses: parsed_dumps, ingest_thread_comments
SELECT dump_id, listing,
       CASE WHEN thread IS NULL THEN 'malformed' WHEN (thread ->> 'id') IS NULL THEN 'no_id' ELSE 'ok' END AS status,
       thread ->> 'id' AS post_id,
       (SELECT count(*) FROM ingest_thread_comments c WHERE c.dump_id = d.dump_id)::INT AS comment_count
FROM parsed_dumps d
