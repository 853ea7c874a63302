-- The caller defines `stored`, `candidates` and `merge_run` (run_time, and per_bridge for one mark per bridge).
WITH due AS (
    SELECT c.* FROM candidates c, merge_run
    WHERE coalesce(c.deposit_timestamp >= (
        SELECT max(s.deposit_timestamp) - INTERVAL 72 HOUR FROM stored s
        WHERE s.bridge_name = c.bridge_name OR NOT per_bridge
    ), true) OR EXISTS (
        FROM stored s
        WHERE s.bridge_name = c.bridge_name AND s.correlation_id = c.correlation_id
            AND s.source_chain = c.source_chain AND s.status = 'PENDING'
            AND least(s.deposit_timestamp, c.deposit_timestamp) >= run_time - INTERVAL 720 HOUR
    )
)
SELECT * FROM due
UNION ALL
SELECT * FROM stored ANTI JOIN due USING (bridge_name, correlation_id, source_chain)
