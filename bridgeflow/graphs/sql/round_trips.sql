-- uses: flow_feed_matched
SELECT DISTINCT ON (out.bridge_name, out.correlation_id, out.source_chain)
    out.bridge_name, out.correlation_id, out.source_chain, out.destination_chain, out.recipient_address AS wallet,
    back.bridge_name AS return_bridge_name, back.correlation_id AS return_correlation_id,
    date_sub('second', out.fill_timestamp, back.deposit_timestamp) AS stay_seconds
FROM flow_feed_matched out JOIN flow_feed_matched back
    ON back.user_address = out.recipient_address
    AND back.source_chain = out.destination_chain AND back.destination_chain = out.source_chain
WHERE back.deposit_timestamp > out.fill_timestamp AND back.deposit_timestamp <= out.fill_timestamp + INTERVAL 24 HOUR
    AND back IS DISTINCT FROM out
ORDER BY back.deposit_timestamp, back.bridge_name, back.correlation_id
