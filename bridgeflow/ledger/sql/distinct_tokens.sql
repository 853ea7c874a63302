-- uses: unified_bridge_flows
SELECT * FROM (
    SELECT lower(token_deposited) AS token_address, lower(source_chain) AS blockchain FROM unified_bridge_flows
    UNION
    SELECT lower(token_received), lower(destination_chain) FROM unified_bridge_flows
)
WHERE token_address IS NOT NULL AND blockchain IS NOT NULL
