-- uses: feed_flows_with_tokens
WITH sides(chain, symbol, moved_at, entering, leaving) AS (
    SELECT source_chain, sent_symbol, deposit_timestamp, 0, sent_tokens FROM feed_flows_with_tokens
    UNION ALL
    SELECT destination_chain, paid_symbol, fill_timestamp, paid_tokens, 0 FROM feed_flows_with_tokens
),
daily AS (
    SELECT chain, symbol, timezone('UTC', moved_at)::DATE AS report_day, sum(entering) AS inflow, sum(leaving) AS outflow
    FROM sides WHERE symbol != 'UNKNOWN' AND entering + leaving IS NOT NULL GROUP BY ALL
)
SELECT *, inflow - outflow AS net, sum(net) OVER (PARTITION BY chain, symbol ORDER BY report_day) AS cumulative_net
FROM daily
