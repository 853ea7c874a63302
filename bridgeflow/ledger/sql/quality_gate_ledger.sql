-- uses: log_rows, all_deposits, bridge_flows, unified_bridge_flows, chain_ids
WITH flow_rows AS (
    SELECT bridge_name, correlation_id, source_chain, status FROM bridge_flows
    UNION ALL
    SELECT bridge_name, NULL, chain, 'PENDING' FROM all_deposits WHERE correlation_id IS NULL
),
cells AS (
    SELECT 'staged' AS layer, chain AS subject, unnest(['transaction_hash', 'log_index']) AS column_name,
        unnest([transaction_hash, log_index::VARCHAR]) AS cell
    FROM log_rows WHERE since_start AND registered
    UNION ALL
    SELECT 'bridge', bridge_name, unnest(['correlation_id', 'source_chain', 'status']),
        unnest([correlation_id, source_chain, status])
    FROM flow_rows
    UNION ALL
    SELECT 'ledger', 'all', unnest(['bridge_name', 'correlation_id', 'status', 'source_chain', 'destination_chain']),
        unnest([bridge_name, correlation_id, status, source_chain, destination_chain])
    FROM unified_bridge_flows
),
tested AS (
    SELECT 'staged' AS layer, chain_name AS subject, unnest(['transaction_hash', 'log_index']) AS column_name
    FROM chain_ids
    UNION ALL
    SELECT 'bridge', bridge, unnest(['correlation_id', 'source_chain', 'status'])
    FROM unnest([
        'Across V3', 'Allbridge', 'deBridge DLN', 'Mayan Swift', 'Stargate V1', 'Stargate V2', 'Wormhole'
    ]) AS listed(bridge)
    UNION ALL
    SELECT 'ledger', 'all', unnest(['bridge_name', 'correlation_id', 'status', 'source_chain', 'destination_chain'])
),
assertions AS (
    SELECT *, 'not_null' AS assertion FROM tested
    UNION ALL
    SELECT *, 'accepted_values' FROM tested WHERE column_name = 'status'
)
SELECT
    layer, subject, column_name, assertion, count(cells.layer) AS checked_rows,
    count(cells.layer) FILTER (
        if(assertion = 'not_null', cell IS NULL, cell NOT IN ('PENDING', 'COMPLETED'))
    ) AS failing_rows,
    failing_rows = 0 AS passed
FROM assertions LEFT JOIN cells USING (layer, subject, column_name)
GROUP BY 1, 2, 3, 4
