-- uses: flow_feed_matched
WITH durations AS (
    SELECT
        bridge_name,
        greatest(0, coalesce(
            time_to_fill_seconds, date_sub('second', deposit_timestamp, TIMESTAMPTZ '2026-10-05 02:00:00+00')
        )) AS duration,
        count(*) AS ended, count(*) FILTER (status = 'COMPLETED') AS filled
    FROM flow_feed_matched GROUP BY ALL
),
steps AS (SELECT *, sum(ended) OVER (PARTITION BY bridge_name ORDER BY duration DESC) AS remaining FROM durations)
SELECT
    bridge_name, horizon::BIGINT AS horizon_seconds,
    sum(if(duration <= horizon, filled, 0))::BIGINT AS filled_count,
    sum(if(duration > horizon, ended, 0))::BIGINT AS at_risk,
    product(if(duration <= horizon, 1 - filled / remaining, 1)) AS survival
FROM steps, unnest([60, 300, 3600, 86400, 259200, 604800, 2592000]) AS horizons(horizon)
GROUP BY 1, 2
