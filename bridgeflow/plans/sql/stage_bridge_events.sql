-- uses: staged
SELECT
    chain, transaction_hash, log_index, block_timestamp, block_number, address,
    topics[1] AS topic0, topics[2] AS topic1, topics[3] AS topic2, topics[4] AS topic3, topics, data
FROM staged
