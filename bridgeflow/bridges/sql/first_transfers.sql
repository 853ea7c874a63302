-- uses: sibling_rows
SELECT DISTINCT ON (chain, tx_hash) chain, tx_hash, address AS token, t2.party AS payee, w0.amount AS paid
FROM sibling_rows WHERE event_name = 'Transfer' ORDER BY place
