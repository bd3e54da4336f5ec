-- uses: posts, clean_text, score_sentiment
SELECT *,
       len(regexp_extract_all(coalesce(title, ''), '[^\t-\r\x1c-\x1f\x85\p{Z}]+'))::INT AS title_length,
       len(regexp_extract_all(coalesce(selftext, ''), '[^\t-\r\x1c-\x1f\x85\p{Z}]+'))::INT AS selftext_length,
       len(regexp_extract_all(full_clean_text, '[^ ]+'))::INT AS total_length
FROM posts JOIN clean_text USING (row_no) JOIN score_sentiment USING (id)
