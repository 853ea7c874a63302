-- uses: log_rows, roles
-- Among the rows that meet a condition, the lowest place is the newest version of the first log.
SELECT
    *, transaction_hash AS tx_hash,
    row_number() OVER (
        PARTITION BY chain, transaction_hash ORDER BY log_index, block_timestamp DESC, ingested_at DESC
    ) AS place
FROM log_rows LEFT JOIN roles USING (chain)
WHERE since_start AND has_key
