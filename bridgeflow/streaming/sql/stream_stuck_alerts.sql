-- uses: flow_feed_matched
SELECT
    bridge_name, correlation_id, source_chain, deposit_timestamp, deposit_timestamp + INTERVAL 168 HOUR AS due_at,
    if(status = 'PENDING', 'OPEN', 'RESOLVED') AS alert_state, fill_timestamp AS resolved_at
FROM flow_feed_matched
WHERE (status = 'PENDING' OR fill_timestamp > due_at) AND due_at < greatest(
    (SELECT max(block_timestamp) FROM feed_deposits), (SELECT max(block_timestamp) FROM feed_fills)
)
