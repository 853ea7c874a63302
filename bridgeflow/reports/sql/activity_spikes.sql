-- uses: distinct_deposits
WITH calendar AS (
    SELECT bridge_name, source_chain,
        unnest(generate_series(min(report_day), max(report_day), INTERVAL 1 DAY))::DATE AS report_day
    FROM distinct_deposits GROUP BY 1, 2
),
daily AS (
    SELECT bridge_name, source_chain, report_day, count(transaction_hash) AS deposit_count
    FROM calendar LEFT JOIN distinct_deposits USING (bridge_name, source_chain, report_day) GROUP BY ALL
),
compared AS (
    SELECT
        *, if(count(*) OVER earlier = 7, avg(deposit_count) OVER earlier, NULL) AS baseline_mean,
        if(count(*) OVER earlier = 7, stddev_samp(deposit_count) OVER earlier, NULL) AS baseline_stddev
    FROM daily
    WINDOW earlier AS (PARTITION BY bridge_name, source_chain ORDER BY report_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *, coalesce(deposit_count >= 5 AND deposit_count > 2 * baseline_mean, false) AS is_spike FROM compared
