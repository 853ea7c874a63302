-- uses: unified_bridge_flows_enriched
WITH deposits AS (
    SELECT *, if(source_chain = 'avalanche', 'avax', source_chain) || ':' || token_deposited_address AS coin
    FROM unified_bridge_flows_enriched
),
prices AS (SELECT DISTINCT coin_id, quoted_at, price FROM coin_quotes WHERE isfinite(price) AND price > 0)
SELECT
    bridge_name, correlation_id, source_chain, destination_chain, deposit_timestamp, quoted_at, price,
    if(token_deposited_symbol = 'UNKNOWN', NULL, amount_deposited_normalized * price) AS usd_value
FROM deposits ASOF LEFT JOIN prices ON coin = coin_id AND deposit_timestamp >= quoted_at
