-- uses: unified_bridge_flows, flow_feed_matched
WITH ledger AS (
    SELECT * REPLACE (coalesce(destination_chain, 'unknown') AS destination_chain)
    FROM (
        FROM unified_bridge_flows
        UNION ALL BY NAME
        SELECT * EXCLUDE (recipient_address)
        FROM flow_feed_matched ANTI JOIN unified_bridge_flows USING (bridge_name, correlation_id, source_chain)
    )
),
token_dimension AS (
    WITH unified_bridge_flows AS (FROM ledger) FROM {token_dim_refresh given unified_bridge_flows}
)
FROM {enrichment given token_dimension}
