-- uses: unified_bridge_flows
SELECT
    bridge_name, count(*) AS completed_count, count(*) FILTER (taken < 0) AS negative_count,
    min(taken) AS min_seconds, max(taken) AS max_seconds, avg(taken) AS mean_seconds,
    quantile_cont(taken, 0.5) AS p50_seconds, quantile_cont(taken, 0.9) AS p90_seconds,
    quantile_cont(taken, 0.99) AS p99_seconds
FROM (SELECT bridge_name, time_to_fill_seconds AS taken FROM unified_bridge_flows WHERE status = 'COMPLETED')
GROUP BY bridge_name
