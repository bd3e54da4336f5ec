-- uses: parsed_dumps, listed_communities
SELECT dump_id, listing, thread ->> 'id' AS id, thread ->> 'title' AS title, thread ->> 'selftext' AS selftext,
       try_cast(thread ->> 'created_utc' AS DOUBLE) AS created_utc,
       try_cast(thread ->> 'score' AS BIGINT) AS score,
       try_cast(thread ->> 'num_comments' AS BIGINT) AS num_comments,
       thread ->> 'permalink' AS permalink, thread ->> 'url' AS url,
       coalesce(thread ->> 'author', 'None') AS author, thread ->> 'subreddit' AS subreddit,
       try_cast(thread ->> 'upvote_ratio' AS DOUBLE) AS upvote_ratio,
       try_cast(thread ->> 'is_self' AS BOOLEAN) AS is_self,
       try_cast(thread ->> 'over_18' AS BOOLEAN) AS over_18,
       try_cast(thread ->> 'spoiler' AS BOOLEAN) AS spoiler,
       try_cast(thread ->> 'stickied' AS BOOLEAN) AS stickied,
       try_cast(thread ->> 'gilded' AS BIGINT) AS gilded,
       collection_time, coalesce(listed_category, 'Unknown') AS category,
       make_timestamp(round(if(abs(created_utc) <= 9223372036, created_utc, NULL) * 1e6)::BIGINT)
           AS created_datetime
FROM parsed_dumps LEFT JOIN listed_communities ON community = lower(thread ->> 'subreddit')
WHERE (thread ->> 'id') IS NOT NULL
