-- uses: posts
SELECT id,
       len(regexp_extract_all(text, '[^\t-\r\x1c-\x1f\x85\p{Z}]+'))::INT AS words,
       len([piece FOR piece IN regexp_split_to_array(text, '[.!?\n]') IF regexp_matches(piece, '\p{L}')])::INT
           AS sentences,
       len(regexp_extract_all(text, '[aeiouyAEIOUY]+'))::INT AS syllables,
       words / nullif(sentences, 0) AS words_per_sentence,
       206.835 - 1.015 * words_per_sentence - 84.6 * (syllables / nullif(words, 0)) AS reading_ease
FROM (SELECT id, concat(title, chr(10), selftext) AS text FROM posts)
