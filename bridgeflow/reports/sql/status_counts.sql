-- uses: unified_bridge_flows
SELECT
    bridge_name, status, count(*) AS flow_count, count(*) / sum(count(*)) OVER (PARTITION BY bridge_name) AS share,
    min(deposit_timestamp) AS oldest_deposit, max(deposit_timestamp) AS newest_deposit
FROM unified_bridge_flows GROUP BY 1, 2
