-- uses: flow_feed_matched
WITH flights AS (FROM flow_feed_matched WHERE fill_timestamp > deposit_timestamp),
instants AS (SELECT DISTINCT bridge_name, deposit_timestamp AS instant FROM flights),
levels AS (
    SELECT bridge_name, instant, count(*) AS in_flight FROM instants JOIN flights USING (bridge_name)
    WHERE deposit_timestamp <= instant AND instant < fill_timestamp GROUP BY ALL
)
SELECT DISTINCT ON (bridge_name) bridge_name, flow_count, in_flight AS peak_in_flight, instant AS peak_at
FROM levels JOIN (SELECT bridge_name, count(*) AS flow_count FROM flights GROUP BY ALL) USING (bridge_name)
ORDER BY in_flight DESC, instant
