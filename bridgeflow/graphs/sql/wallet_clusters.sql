-- uses: flow_feed_matched
WITH links AS (SELECT user_address AS a, recipient_address AS b FROM flow_feed_matched)
SELECT node AS wallet, component AS cluster_id, count(*) OVER (PARTITION BY component) AS cluster_size
FROM {components given links}
