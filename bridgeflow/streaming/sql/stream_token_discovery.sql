WITH distinct_tokens AS (
    SELECT lower(token_address) AS token_address, lower(chain) AS blockchain, min(block_timestamp) AS first_seen
    FROM (
        SELECT token_address, source_chain AS chain, block_timestamp FROM feed_deposits
        UNION ALL
        SELECT token_address, destination_chain, block_timestamp FROM feed_fills
    )
    GROUP BY 1, 2
)
SELECT * EXCLUDE (first_seen), first_seen FROM {resolved_tokens given distinct_tokens}
