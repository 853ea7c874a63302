-- uses: distinct_deposits
SELECT
    bridge_name, week_start,
    row_number() OVER (PARTITION BY bridge_name, week_start ORDER BY count(*) DESC, wallet)::INTEGER AS place,
    wallet, count(*) AS deposit_count, count(*) / sum(count(*)) OVER (PARTITION BY bridge_name, week_start) AS share
FROM distinct_deposits WHERE wallet IS NOT NULL
GROUP BY bridge_name, week_start, wallet QUALIFY place <= 10
