-- uses: resolved_tokens
SELECT *, 'existing' AS origin FROM dim_tokens UNION ALL SELECT * FROM resolved_tokens
