-- uses: flow_stargate_v2_matched, stargate_v2_received
SELECT DISTINCT ON (correlation_id, source_chain)
    flow.* REPLACE (
        f.chain AS destination_chain, f.block_time AS fill_timestamp,
        date_sub('second', deposit_timestamp, f.block_time) AS time_to_fill_seconds,
        'COMPLETED' AS status, f.tx_hash AS destination_tx_hash,
        f.token_received_address AS token_received, f.amount_received AS amount_received
    )
FROM flow_stargate_v2_matched flow JOIN stargate_v2_received f ON f.guid = '0x' || correlation_id
WHERE flow.status = 'PENDING' AND NOT starts_with(correlation_id, '0x')
ORDER BY f.block_time, f.tx_hash, f.chain, f.log_index
