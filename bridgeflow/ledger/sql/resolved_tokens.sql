-- uses: new_token_discovery
WITH latest AS (SELECT DISTINCT ON (coin_id) * FROM coin_quotes ORDER BY quoted_at DESC)
SELECT
    t.*,
    coalesce(o.symbol, q.symbol, 'UNKNOWN') AS symbol, coalesce(o.decimals, q.decimals, 18) AS decimals,
    CASE WHEN o.symbol IS NOT NULL THEN 'override' WHEN q.coin_id IS NOT NULL THEN 'service' ELSE 'default' END AS origin
FROM new_token_discovery t
LEFT JOIN pool_overrides o ON o.token_address = t.token_address AND o.blockchain = t.blockchain
LEFT JOIN latest q ON q.coin_id = if(t.blockchain = 'avalanche', 'avax', t.blockchain) || ':' || t.token_address
