-- uses: previous_ledger, unified_bridge_flows_incremental
WITH stored AS (
    WITH ledger AS (FROM previous_ledger), token_dimension AS (FROM dim_tokens)
    FROM {enrichment given token_dimension}
),
candidates AS (
    WITH ledger AS (FROM unified_bridge_flows_incremental),
    token_dimension AS (
        WITH unified_bridge_flows AS (FROM ledger) FROM {token_dim_refresh given unified_bridge_flows}
    )
    FROM {enrichment given token_dimension}
),
merge_run AS (SELECT TIMESTAMPTZ '2026-10-05 02:00:00+00' AS run_time, false AS per_bridge)
FROM {windowed_merge given merge_run}
