-- uses: unified_bridge_flows, token_dim_refresh
WITH ledger AS (
    SELECT * REPLACE (coalesce(destination_chain, 'unknown') AS destination_chain) FROM unified_bridge_flows
),
token_dimension AS (FROM token_dim_refresh)
FROM {enrichment given token_dimension}
