-- uses: bridge_logs, sibling_rows
WITH firsts AS (
    SELECT
        chain, tx_hash,
        arg_min(s, place) FILTER (event_name = 'Receive') AS a,
        arg_min(s, place) FILTER (event_name = 'ReceiveFromChain') AS b,
        arg_min(s, place) FILTER (event_name = 'ReceiveToken') AS c,
        arg_min(s, place) FILTER (event_name = 'SwapRemote') AS d,
        arg_min(s, place) FILTER (event_name = 'RedeemRemoteCallback') AS e,
        arg_min(s, place) FILTER (event_name = 'RedeemLocalCallback') AS f,
        arg_min(s, place) FILTER (event_name = 'Transfer') AS t
    FROM (SELECT chain, tx_hash, place, event_name, address, t1, t2, w0, w1, w2, w3, w4 FROM sibling_rows) s
    GROUP BY ALL
)
SELECT DISTINCT ON (chain, tx_hash, nonce)
    chain, tx_hash, log_index, block_time, block_number, w1.whole AS nonce,
    coalesce(a.event_name, b.event_name, c.event_name, d.event_name, e.event_name, f.event_name) AS event_type,
    t1.party_number AS source_chain_id, '0x' || left(w4.text, 40) AS source_bridge_address,
    coalesce(
        a.t2.party, b.t2.party, t.t2.party, c.w1.address, d.w0.address, e.w2.address, f.w3.address
    ) AS recipient,
    coalesce(a.address, b.address, c.address, d.address, e.address, f.address) AS pool_address,
    coalesce(
        a.t1.party, b.address, c.w0.address, t.address, d.address, e.address, f.address, native
    ) AS token_received_address,
    coalesce(
        a.w0.amount, b.w0.amount, b.w2.amount, c.w2.amount, d.w1.amount, e.w3.amount, f.w4.amount
    ) AS amount_received
FROM bridge_logs JOIN firsts USING (chain, tx_hash)
WHERE event_name = 'PacketReceived' AND stargate_v1_bridge IS NOT NULL AND event_type IS NOT NULL
ORDER BY log_index
