SELECT * FROM dim_tokens
