-- uses: posts
SELECT scope, name, row_number() OVER (PARTITION BY scope, name ORDER BY score DESC NULLS LAST, id)::INT AS rank,
       id, score, num_comments, rank = 1 AND score IS NOT NULL AS is_top_post,
       coalesce(regexp_replace(title, '[^\x00-\x7F]', '?', 'g'), 'Untitled') AS safe_title
FROM (UNPIVOT posts ON category, subreddit INTO NAME scope VALUE name)
QUALIFY rank <= 3
