-- uses: distinct_tokens
SELECT * FROM distinct_tokens t
WHERE token_address != '0x' || repeat('e', 40) AND NOT EXISTS (
    FROM dim_tokens d WHERE lower(d.token_address) = t.token_address AND lower(d.blockchain) = t.blockchain
)
