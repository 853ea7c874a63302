-- uses: previous_run, log_rows
WITH stored AS (WITH run_parameters AS (FROM previous_run) FROM {staged given run_parameters}),
bounds AS (SELECT chain, max(block_timestamp) - INTERVAL 72 HOUR AS bound FROM stored GROUP BY chain),
batch AS (
    SELECT DISTINCT ON (chain, transaction_hash, log_index) log_rows.*
    FROM log_rows LEFT JOIN bounds USING (chain)
    WHERE has_key AND registered AND coalesce(block_timestamp >= bound, since_start)
    ORDER BY block_timestamp DESC, ingested_at DESC
)
SELECT * FROM batch
UNION ALL
SELECT * FROM stored ANTI JOIN batch USING (chain, transaction_hash, log_index)
