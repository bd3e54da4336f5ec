-- uses: comments, cleaned_writings, text_scores
SELECT id, post_id, clean AS clean_body,
       if(clean IS NULL, NULL, len(regexp_extract_all(body, '[^\t-\r\x1c-\x1f\x85\p{Z}]+')))::INT AS comment_length,
       sentiment_compound, sentiment_pos, sentiment_neg, sentiment_neu, sentiment_category
FROM comments
LEFT JOIN (FROM cleaned_writings JOIN text_scores USING (kind, id) WHERE kind = 'comment') USING (id)
