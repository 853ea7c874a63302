SELECT
    *, lower(user_address) AS wallet, timezone('UTC', block_timestamp)::DATE AS report_day,
    date_trunc('week', report_day)::DATE AS week_start
FROM (SELECT DISTINCT * EXCLUDE (ingested_at) FROM feed_deposits)
