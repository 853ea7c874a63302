WITH known AS (
    SELECT bridge_name, correlation_id, source_chain, min(d.ingested_at) AS opened, min(f.ingested_at) AS filled
    FROM feed_deposits d LEFT JOIN feed_fills f USING (bridge_name, correlation_id)
    WHERE correlation_id IS NOT NULL GROUP BY ALL
)
SELECT
    bridge_name, correlation_id, source_chain, 'PENDING' AS status,
    opened AS valid_from, filled AS valid_to, filled IS NULL AS is_current
FROM known WHERE filled IS NULL OR filled > opened
UNION ALL
SELECT bridge_name, correlation_id, source_chain, 'COMPLETED', greatest(opened, filled), NULL, true
FROM known WHERE filled IS NOT NULL
