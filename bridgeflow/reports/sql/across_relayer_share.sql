-- uses: across_fills
WITH counts AS (
    SELECT chain, date_trunc('week', timezone('UTC', block_time))::DATE AS week_start, relayer, count(*) AS fill_count
    FROM across_fills WHERE relayer IS NOT NULL GROUP BY ALL
),
shares AS (SELECT *, fill_count / sum(fill_count) OVER (PARTITION BY chain, week_start) AS share FROM counts)
SELECT
    *, rank() OVER (PARTITION BY chain, week_start ORDER BY fill_count DESC) AS share_rank,
    sum(share * share) OVER (PARTITION BY chain, week_start) AS concentration
FROM shares
