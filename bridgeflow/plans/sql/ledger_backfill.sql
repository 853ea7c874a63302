-- uses: unified_bridge_flows
WITH extended AS (
    WITH run_parameters AS (
        SELECT TIMESTAMPTZ '2026-08-03 00:00:00+00' AS start_date, TIMESTAMPTZ 'infinity' AS delivered_before
    )
    FROM {unified_bridge_flows given run_parameters}
)
SELECT
    extended.*,
    CASE
        WHEN earlier.status IS NULL THEN 'inserted' WHEN earlier IS DISTINCT FROM extended THEN 'updated'
        ELSE 'unchanged'
    END AS backfill_effect
FROM extended LEFT JOIN unified_bridge_flows earlier USING (bridge_name, correlation_id, source_chain)
