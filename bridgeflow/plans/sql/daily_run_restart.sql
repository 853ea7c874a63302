-- uses: previous_ledger, unified_bridge_flows_incremental
WITH ledger AS (
    SELECT * REPLACE (coalesce(destination_chain, 'unknown') AS destination_chain)
    FROM unified_bridge_flows_incremental
),
token_dimension AS (
    WITH unified_bridge_flows AS (FROM previous_ledger UNION ALL FROM ledger)
    FROM {token_dim_refresh given unified_bridge_flows}
)
FROM {enrichment given token_dimension}
