WITH open_deposits AS (
    SELECT DISTINCT bridge_name, destination_chain, lower(user_address) AS user_address,
        transaction_hash AS deposit_tx_hash, block_timestamp AS deposit_timestamp
    FROM feed_deposits ANTI JOIN feed_fills USING (bridge_name, correlation_id)
),
open_fills AS (
    SELECT DISTINCT bridge_name, destination_chain, lower(user_address) AS user_address,
        transaction_hash AS fill_tx_hash, block_timestamp AS fill_timestamp
    FROM feed_fills ANTI JOIN feed_deposits USING (bridge_name, correlation_id)
)
SELECT *, date_sub('second', deposit_timestamp, fill_timestamp) AS gap_seconds
FROM open_deposits JOIN open_fills USING (bridge_name, destination_chain, user_address)
WHERE fill_timestamp BETWEEN deposit_timestamp AND deposit_timestamp + INTERVAL 24 HOUR
QUALIFY row_number() OVER (
    PARTITION BY bridge_name, destination_chain, user_address, deposit_tx_hash, deposit_timestamp
    ORDER BY fill_timestamp, fill_tx_hash
) = 1 AND row_number() OVER (
    PARTITION BY bridge_name, destination_chain, user_address, fill_tx_hash, fill_timestamp
    ORDER BY deposit_timestamp DESC, deposit_tx_hash
) = 1
