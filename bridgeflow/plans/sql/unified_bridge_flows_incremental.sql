-- uses: previous_ledger, candidate_flows
WITH stored AS (FROM previous_ledger),
candidates AS (WITH bridge_flows AS (FROM candidate_flows) FROM {unified_bridge_flows given bridge_flows}),
merge_run AS (SELECT TIMESTAMPTZ '2026-10-05 02:00:00+00' AS run_time, false AS per_bridge)
FROM {windowed_merge given merge_run}
