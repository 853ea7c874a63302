-- uses: unified_bridge_flows_incremental, unified_bridge_flows
SELECT
    bridge_name, correlation_id, source_chain,
    CASE
        WHEN kept.status IS NULL THEN 'missing'
        WHEN rebuilt.status IS NULL THEN 'extra'
        WHEN kept.status = 'PENDING' AND rebuilt.status = 'COMPLETED' THEN 'stale_pending'
        ELSE 'changed'
    END AS drift,
    kept.status AS stored_status, rebuilt.status AS rebuilt_status,
    coalesce(rebuilt.deposit_timestamp, kept.deposit_timestamp) AS deposit_timestamp
FROM unified_bridge_flows_incremental kept
FULL JOIN unified_bridge_flows rebuilt USING (bridge_name, correlation_id, source_chain)
WHERE kept IS DISTINCT FROM rebuilt
