-- uses: feed_flows_with_tokens
SELECT
    source_chain, destination_chain, sent_symbol AS symbol, bridge_name, count(*) AS flow_count,
    median(paid_tokens / sent_tokens) AS median_payout, min(paid_tokens / sent_tokens) AS worst_payout,
    sum(paid_tokens) / sum(sent_tokens) AS weighted_payout
FROM feed_flows_with_tokens
WHERE amount_deposited > 0 AND amount_received > 0 AND sent_symbol = paid_symbol AND sent_symbol != 'UNKNOWN'
GROUP BY ALL
