-- uses: flow_feed_matched
WITH flows AS (
    SELECT
        *, count(*) OVER (PARTITION BY user_address, bridge_name) AS bridge_flows,
        lag(deposit_timestamp) OVER (PARTITION BY user_address ORDER BY deposit_timestamp) AS previous
    FROM flow_feed_matched WHERE user_address IS NOT NULL
)
SELECT
    user_address AS wallet, count(*) AS flow_count, count(*) FILTER (status = 'COMPLETED') AS completed_count,
    count(DISTINCT bridge_name) AS bridge_count, count(DISTINCT source_chain) AS chain_count,
    count(DISTINCT timezone('UTC', deposit_timestamp)::DATE) AS active_days,
    min(deposit_timestamp) AS first_deposit, max(deposit_timestamp) AS last_deposit,
    first(bridge_name ORDER BY bridge_flows DESC, bridge_name) AS top_bridge,
    max(date_sub('second', previous, deposit_timestamp)) AS longest_pause_seconds
FROM flows GROUP BY 1
