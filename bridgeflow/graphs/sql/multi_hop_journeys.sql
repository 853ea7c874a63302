-- uses: flow_feed_matched
WITH RECURSIVE flows AS (SELECT *, [bridge_name, correlation_id, source_chain] AS flow FROM flow_feed_matched),
parents AS (
    SELECT DISTINCT ON (c.flow) c.flow, p.flow AS parent
    FROM flows c JOIN flows p ON p.recipient_address = c.user_address AND p.destination_chain = c.source_chain
    WHERE p.deposit_timestamp < c.deposit_timestamp AND p.fill_timestamp < c.deposit_timestamp
        AND c.deposit_timestamp <= p.fill_timestamp + INTERVAL 1 HOUR
    ORDER BY p.fill_timestamp DESC, p.flow
),
walk(flow, root, hop) AS (
    SELECT flow, flow, 1::BIGINT FROM flows ANTI JOIN parents USING (flow)
    UNION ALL
    SELECT parents.flow, root, hop + 1 FROM walk JOIN parents ON parent = walk.flow
)
SELECT
    flow[1] AS bridge_name, flow[2] AS correlation_id, flow[3] AS source_chain,
    root[1] AS root_bridge_name, root[2] AS root_correlation_id, root[3] AS root_source_chain,
    hop, count(*) OVER (PARTITION BY root) AS journey_size
FROM walk
