-- uses: feed_flows_with_tokens
WITH comparable AS (
    FROM feed_flows_with_tokens
    WHERE amount_deposited > 0 AND amount_received > 0
        AND token_deposited || token_received || destination_chain IS NOT NULL
),
ballots(token_address, blockchain, vote) AS (
    SELECT token_received, lower(destination_chain),
        sent_decimals + log10(amount_received::DOUBLE / amount_deposited::DOUBLE)
    FROM comparable WHERE sent_symbol IS NOT NULL AND paid_symbol IS NULL
    UNION ALL
    SELECT token_deposited, lower(source_chain),
        paid_decimals + log10(amount_deposited::DOUBLE / amount_received::DOUBLE)
    FROM comparable WHERE sent_symbol IS NULL AND paid_symbol IS NOT NULL
),
tally AS (SELECT token_address, blockchain, vote::BIGINT AS choice, count(*) AS backing FROM ballots GROUP BY ALL)
SELECT
    token_address, blockchain, first(choice ORDER BY backing DESC, choice) AS inferred_decimals,
    sum(backing)::BIGINT AS votes, max(backing) AS agreeing_votes
FROM tally GROUP BY ALL
