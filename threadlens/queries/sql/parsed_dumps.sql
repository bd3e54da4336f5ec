-- Each dump once, with its payload as `thread` if that is a complete JSON object.
SELECT dump_id, listing, collection_time, if(json_type(parsed) = 'OBJECT', parsed, NULL) AS thread
FROM (SELECT DISTINCT *, try_cast(payload AS JSON) AS parsed FROM thread_dumps)
