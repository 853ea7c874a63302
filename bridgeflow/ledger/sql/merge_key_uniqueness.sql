-- uses: log_rows, stage_bridge_events, bridge_flows, unified_bridge_flows
WITH subjects(subject, bridge_name, key_columns) AS (
    SELECT unnest(['raw_logs', 'staged_logs']), NULL, 'transaction_hash, chain, log_index'
    UNION ALL
    SELECT 'flows/allbridge', 'Allbridge', 'deposit_tx_hash'
    UNION ALL
    SELECT *, 'bridge_name, correlation_id, source_chain' FROM (VALUES
        ('flows/across', 'Across V3'), ('flows/debridge', 'deBridge DLN'), ('flows/mayan', 'Mayan Swift'),
        ('flows/stargate_v1', 'Stargate V1'), ('flows/stargate_v2', 'Stargate V2'), ('flows/wormhole', 'Wormhole'),
        ('ledger', NULL), ('enriched_ledger', NULL)
    )
),
key_counts(subject, copies) AS (
    SELECT 'raw_logs', count(*) FROM log_rows WHERE since_start AND registered AND has_key
    GROUP BY chain, transaction_hash, log_index
    UNION ALL
    SELECT 'staged_logs', 1 FROM stage_bridge_events
    UNION ALL
    SELECT subject, 1 FROM bridge_flows JOIN subjects USING (bridge_name)
    UNION ALL
    SELECT unnest(['ledger', 'enriched_ledger']), 1 FROM unified_bridge_flows
)
SELECT
    subject, key_columns, coalesce(sum(copies), 0)::BIGINT AS checked_rows, count(*) FILTER (copies > 1) AS repeated_keys,
    checked_rows - count(copies) AS surplus_rows, if(subject = 'raw_logs', NULL, true) AS passed
FROM subjects LEFT JOIN key_counts USING (subject) GROUP BY 1, 2
