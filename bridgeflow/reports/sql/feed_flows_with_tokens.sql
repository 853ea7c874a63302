-- uses: flow_feed_matched, token_lookup
SELECT
    flow_feed_matched.*,
    sent.symbol AS sent_symbol, sent.decimals AS sent_decimals,
    amount_deposited::DOUBLE / 10 ** sent.decimals AS sent_tokens,
    paid.symbol AS paid_symbol, paid.decimals AS paid_decimals,
    amount_received::DOUBLE / 10 ** paid.decimals AS paid_tokens
FROM flow_feed_matched
LEFT JOIN token_lookup sent ON sent.token = token_deposited AND sent.token_chain = lower(source_chain)
LEFT JOIN token_lookup paid ON paid.token = token_received AND paid.token_chain = lower(destination_chain)
