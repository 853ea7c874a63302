-- uses: across_deposits, chain_ids
WITH links AS (
    SELECT chain || ':' || input_token AS a, chain_name || ':' || output_token AS b
    FROM across_deposits JOIN chain_ids ON chain_id = destination_chain_id
    WHERE regexp_full_match(input_token, '0x[0-9a-f]{40}') AND regexp_full_match(output_token, '0x[0-9a-f]{40}')
        AND '0x' || repeat('0', 40) NOT IN (input_token, output_token)
)
SELECT
    split_part(node, ':', 1) AS blockchain, split_part(node, ':', 2) AS token_address, component AS family_id,
    count(*) OVER (PARTITION BY component) AS family_size,
    count(DISTINCT blockchain) OVER (PARTITION BY component) AS chain_count
FROM {components given links}
