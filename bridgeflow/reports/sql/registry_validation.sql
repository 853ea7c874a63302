WITH entries AS (SELECT chain, kind, lower(entry) AS entry, count(*) AS listings FROM bridge_registry GROUP BY 1, 2, 3),
sightings(chain, kind, entry, seen) AS (
    SELECT chain, 'contract', lower(address), block_timestamp FROM raw_logs
    UNION ALL
    SELECT chain, 'topic', lower(topics[1]), block_timestamp FROM raw_logs
)
SELECT
    chain, kind, entry, listings,
    regexp_full_match(kind || entry, 'contract0x[0-9a-f]{40}|topic0x[0-9a-f]{64}') AS well_formed,
    count(seen) AS matched_rows, max(seen) AS last_seen
FROM entries LEFT JOIN sightings USING (chain, kind, entry) GROUP BY ALL
