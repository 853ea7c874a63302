-- uses: unified_bridge_flows, unified_bridge_flows_enriched, token_dim_refresh
WITH restated AS (
    WITH ledger AS (FROM unified_bridge_flows), token_dimension AS (FROM token_dim_refresh)
    FROM {enrichment given token_dimension}
),
compared AS (
    SELECT
        n.*,
        n.token_deposited_symbol != o.token_deposited_symbol
            OR n.token_deposited_decimals != o.token_deposited_decimals AS deposited,
        n.token_received_symbol != o.token_received_symbol
            OR n.token_received_decimals != o.token_received_decimals AS received
    FROM restated n JOIN unified_bridge_flows_enriched o USING (bridge_name, correlation_id, source_chain)
)
SELECT * EXCLUDE (deposited, received), if(deposited, if(received, 'both', 'deposited'), 'received') AS changed_side
FROM compared WHERE deposited OR received
