-- uses: distinct_deposits, token_lookup
SELECT
    to_timestamp(floor(epoch(block_timestamp) / 3600) * 3600) AS hour_start, bridge_name, source_chain,
    coalesce(symbol, 'UNKNOWN') AS symbol, count(*) AS deposit_count,
    coalesce(sum(raw_amount::DOUBLE / 10 ** coalesce(decimals, 18)), 0) AS volume
FROM distinct_deposits LEFT JOIN token_lookup ON token = lower(token_address) AND token_chain = lower(source_chain)
GROUP BY 1, 2, 3, 4
