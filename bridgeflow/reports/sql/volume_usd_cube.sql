-- uses: deposit_usd_values
SELECT
    grouping(bridge, origin, destination)::INTEGER AS total_level, coalesce(bridge, 'ALL') AS bridge_name,
    coalesce(origin, 'ALL') AS source_chain, coalesce(destination, 'ALL') AS destination_chain,
    count(*) AS flow_count, count(usd_value) AS priced_count, coalesce(sum(usd_value), 0) AS usd_volume
FROM (
    SELECT bridge_name AS bridge, source_chain AS origin, coalesce(destination_chain, 'unknown') AS destination, usd_value
    FROM deposit_usd_values
)
GROUP BY CUBE (bridge, origin, destination) HAVING count(*) > 0
