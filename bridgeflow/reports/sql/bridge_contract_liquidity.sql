-- uses: token_transfers, configured_addresses
-- Amounts are summed as two halves of 19 digits, which cannot overflow.
WITH movements AS (
    SELECT
        chain, address AS contract_address, token_address, timezone('UTC', block_timestamp)::DATE AS report_day,
        if(payee = address, amount::HUGEINT, 0) AS entering, if(payer = address, amount::HUGEINT, 0) AS leaving,
        10000000000000000000::HUGEINT AS half
    FROM token_transfers JOIN configured_addresses USING (chain)
    WHERE address IN (payer, payee) AND token_address IS NOT NULL AND amount IS NOT NULL
),
sums AS (
    SELECT DISTINCT
        chain, contract_address, token_address, report_day,
        list_transform(
            [
                [sum(entering // half) OVER today, sum(entering % half) OVER today],
                [sum(leaving // half) OVER today, sum(leaving % half) OVER today],
                [sum(entering // half) OVER so_far, sum(entering % half) OVER so_far],
                [sum(leaving // half) OVER so_far, sum(leaving % half) OVER so_far]
            ],
            lambda s: try_cast((s[1] + s[2] // half)::VARCHAR || lpad((s[2] % half)::VARCHAR, 19, '0') AS DECIMAL(38, 0))
        ) AS totals
    FROM movements
    WINDOW
        today AS (PARTITION BY chain, contract_address, token_address, report_day),
        so_far AS (PARTITION BY chain, contract_address, token_address ORDER BY report_day)
)
SELECT * EXCLUDE (totals), totals[1] AS inflow, totals[2] AS outflow, totals[3] - totals[4] AS balance FROM sums
