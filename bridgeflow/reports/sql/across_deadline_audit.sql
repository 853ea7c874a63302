-- uses: across_deposits, across_fills, chain_ids
SELECT DISTINCT ON (d.chain, d.tx_hash, d.log_index)
    d.chain, d.tx_hash, d.log_index, d.deposit_id, f.block_time AS fill_time, f.relayer,
    CASE
        WHEN fill_time IS NULL AND d.fill_deadline < epoch(TIMESTAMPTZ '2026-10-05 02:00:00+00') THEN 'expired'
        WHEN fill_time IS NULL THEN 'open'
        WHEN floor(epoch(fill_time)) > d.fill_deadline THEN 'late'
        WHEN d.exclusive_relayer != '0x' || repeat('0', 40) AND d.exclusive_relayer != f.relayer
            AND floor(epoch(fill_time)) <= d.exclusivity_deadline THEN 'exclusivity_breach'
        ELSE 'on_time'
    END AS outcome
FROM across_deposits d
LEFT JOIN chain_ids ON chain_name = d.chain
LEFT JOIN across_fills f ON f.deposit_id = d.deposit_id AND f.origin_chain_id = chain_id
ORDER BY f.block_time, f.tx_hash, f.chain, f.log_index
