-- uses: token_dimension
SELECT
    lower(token_address) AS token, lower(blockchain) AS token_chain,
    coalesce(first(symbol ORDER BY symbol NULLS LAST), 'UNKNOWN') AS symbol,
    coalesce(first(decimals ORDER BY symbol NULLS LAST, decimals NULLS LAST), 18)::BIGINT AS decimals
FROM token_dimension GROUP BY 1, 2
