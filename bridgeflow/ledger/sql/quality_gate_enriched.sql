-- uses: unified_bridge_flows_enriched
SELECT *, failing_rows = 0 AS passed FROM (
    SELECT
        unnest(['bridge_name', 'correlation_id', 'source_chain', 'destination_chain', 'status', 'status']) AS column_name,
        unnest(['not_null', 'not_null', 'not_null', 'not_null', 'not_null', 'accepted_values']) AS assertion,
        count(*) AS checked_rows,
        unnest([
            count(*) - count(bridge_name), count(*) - count(correlation_id), count(*) - count(source_chain),
            count(*) - count(destination_chain), count(*) - count(status),
            count(*) FILTER (status NOT IN ('PENDING', 'COMPLETED'))
        ]) AS failing_rows
    FROM unified_bridge_flows_enriched
)
