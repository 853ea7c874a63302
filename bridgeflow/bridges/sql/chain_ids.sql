SELECT * FROM (
    VALUES ('ethereum', 1), ('arbitrum', 42161), ('optimism', 10), ('avalanche', 43114), ('polygon', 137)
) AS ids(chain_name, chain_id)
