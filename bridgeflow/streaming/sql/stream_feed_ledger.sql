-- uses: flow_feed_matched
SELECT * FROM flow_feed_matched
