-- uses: previous_flows, candidate_flows
SELECT DISTINCT ON (deposit_tx_hash) * EXCLUDE (run)
FROM (SELECT *, 1 AS run FROM previous_flows UNION ALL SELECT *, 2 FROM candidate_flows)
WHERE bridge_name = 'Allbridge' ORDER BY run DESC
