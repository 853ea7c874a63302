-- uses: distinct_deposits
WITH cohorts AS (
    SELECT bridge_name, wallet, min(week_start) AS cohort_week,
        count(*) OVER (PARTITION BY bridge_name, min(week_start)) AS cohort_size
    FROM distinct_deposits WHERE wallet IS NOT NULL GROUP BY 1, 2
)
SELECT
    bridge_name, cohort_week, ((week_start - cohort_week) // 7)::INTEGER AS week_offset, cohort_size,
    count(DISTINCT wallet) AS active_wallets, active_wallets / cohort_size AS retention
FROM distinct_deposits JOIN cohorts USING (bridge_name, wallet) GROUP BY 1, 2, 3, 4
