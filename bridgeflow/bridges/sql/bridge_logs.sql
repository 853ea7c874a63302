-- uses: staged, roles
SELECT *, transaction_hash AS tx_hash, block_timestamp AS block_time, '0x' || repeat('e', 40) AS native
FROM staged JOIN roles USING (chain)
