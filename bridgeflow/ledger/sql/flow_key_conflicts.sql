-- uses: unified_bridge_flows, all_deposits, all_fills
WITH deposits AS (
    SELECT
        bridge_name, correlation_id, chain AS source_chain, match_key,
        count(*) AS deposit_count, min(block_time) AS first_deposit, max(block_time) AS last_deposit
    FROM all_deposits GROUP BY ALL
),
fills AS (SELECT bridge_name, match_key, count(*) AS matching FROM all_fills GROUP BY ALL)
SELECT
    bridge_name, correlation_id, source_chain, deposit_count, coalesce(matching, 0) AS fill_count,
    deposit_count * greatest(fill_count, 1) AS candidate_rows, first_deposit, last_deposit
FROM unified_bridge_flows
JOIN deposits USING (bridge_name, correlation_id, source_chain)
LEFT JOIN fills USING (bridge_name, match_key)
WHERE deposit_count > 1 OR fill_count > 1
