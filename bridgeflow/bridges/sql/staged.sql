-- uses: log_rows
SELECT * FROM log_rows
WHERE since_start AND has_key AND registered
QUALIFY row_number() OVER (
    PARTITION BY chain, transaction_hash, log_index ORDER BY block_timestamp DESC, ingested_at DESC
) = 1
