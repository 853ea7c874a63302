-- uses: unified_bridge_flows, previous_ledger
WITH yesterday AS (
    WITH run_parameters AS (
        SELECT
            TIMESTAMPTZ '2026-08-06 00:00:00+00' AS start_date, TIMESTAMPTZ '2026-10-04 02:00:00+00' AS delivered_before
    )
    FROM {unified_bridge_flows given run_parameters}
)
SELECT
    today.*,
    CASE
        WHEN yesterday.status IS NULL OR yesterday IS DISTINCT FROM today THEN TIMESTAMPTZ '2026-10-05 02:00:00+00'
        WHEN earlier.status IS NULL OR earlier IS DISTINCT FROM today THEN TIMESTAMPTZ '2026-10-04 02:00:00+00'
        ELSE TIMESTAMPTZ '2026-09-25 02:00:00+00'
    END AS changed_at
FROM unified_bridge_flows today
LEFT JOIN yesterday USING (bridge_name, correlation_id, source_chain)
LEFT JOIN previous_ledger earlier USING (bridge_name, correlation_id, source_chain)
