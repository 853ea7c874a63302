-- uses: distinct_deposits
WITH starts AS (
    SELECT DISTINCT wallet, block_timestamp AS session_start FROM distinct_deposits d
    WHERE NOT EXISTS (
        FROM distinct_deposits earlier
        WHERE earlier.wallet = d.wallet AND earlier.block_timestamp < d.block_timestamp
            AND earlier.block_timestamp >= d.block_timestamp - INTERVAL 30 MINUTE
    )
)
SELECT
    d.wallet, session_start, max(block_timestamp) AS session_end,
    count(*) AS deposit_count, count(DISTINCT bridge_name) AS bridge_count
FROM distinct_deposits d ASOF JOIN starts s ON d.wallet = s.wallet AND block_timestamp >= session_start
GROUP BY 1, 2
