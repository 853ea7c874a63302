-- uses: unified_bridge_flows_enriched
SELECT
    bridge_name, source_chain, coalesce(destination_chain, 'unknown') AS destination_chain, token_deposited_symbol,
    count(*) AS flow_count, count(*) FILTER (status = 'COMPLETED') AS completed_count,
    coalesce(sum(amount_deposited_normalized), 0) AS volume,
    coalesce(sum(amount_deposited_normalized) FILTER (status = 'COMPLETED'), 0) AS completed_volume
FROM unified_bridge_flows_enriched GROUP BY 1, 2, 3, 4
