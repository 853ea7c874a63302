-- uses: roles
SELECT DISTINCT chain, unnest([*COLUMNS(* EXCLUDE (chain, stargate_v2_pools))] || coalesce(stargate_v2_pools, [])) AS address
FROM roles
