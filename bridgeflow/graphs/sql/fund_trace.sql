-- uses: flow_feed_matched
WITH RECURSIVE origin AS (
    SELECT user_address AS wallet, min(deposit_timestamp) AS moment FROM flow_feed_matched
    WHERE user_address IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
),
arrivals(wallet, moment) AS (
    FROM origin
    UNION
    SELECT recipient_address, greatest(deposit_timestamp, fill_timestamp)
    FROM arrivals JOIN flow_feed_matched ON user_address = wallet AND moment <= deposit_timestamp
    WHERE recipient_address IS NOT NULL
)
SELECT wallet, min(moment) AS reached_at, wallet IN (SELECT wallet FROM origin) AS is_origin FROM arrivals GROUP BY 1
