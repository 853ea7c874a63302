SELECT
    chain,
    lower(COLUMNS(* EXCLUDE (chain, stargate_v2_pools))),
    [lower(pool) FOR pool IN stargate_v2_pools] AS stargate_v2_pools
FROM bridge_contracts
