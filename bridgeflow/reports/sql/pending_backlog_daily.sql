-- uses: flow_feed_matched
WITH spans AS (
    SELECT
        bridge_name, timezone('UTC', deposit_timestamp)::DATE AS opens,
        if(status = 'COMPLETED', timezone('UTC', greatest(deposit_timestamp, fill_timestamp))::DATE, NULL) AS closes
    FROM flow_feed_matched
),
calendar AS (
    SELECT
        bridge_name,
        unnest(generate_series(min(opens), greatest(max(opens), max(closes)), INTERVAL 1 DAY))::DATE AS report_day
    FROM spans GROUP BY bridge_name
)
SELECT
    bridge_name, report_day,
    count(*) FILTER (opens = report_day) AS opened, count(*) FILTER (closes = report_day) AS closed,
    count(*) FILTER (opens <= report_day) - count(*) FILTER (closes <= report_day) AS backlog
FROM calendar JOIN spans USING (bridge_name) GROUP BY ALL
