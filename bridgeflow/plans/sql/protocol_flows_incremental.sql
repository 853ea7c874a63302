-- uses: previous_flows, candidate_flows
WITH stored AS (FROM previous_flows WHERE bridge_name != 'Allbridge'),
candidates AS (FROM candidate_flows WHERE bridge_name != 'Allbridge'),
merge_run AS (SELECT TIMESTAMPTZ '2026-10-05 02:00:00+00' AS run_time, true AS per_bridge)
FROM {windowed_merge given merge_run}
