-- uses: token_lists
SELECT id, processed_tokens FROM token_lists WHERE kind = 'post'
