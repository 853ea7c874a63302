-- uses: staged
WITH starts AS (
    SELECT chain, transaction_hash, log_index, data, unnest(range(3, length(data) + 1, 64)) AS first_character
    FROM staged
),
words AS (
    SELECT
        *, substr(data, first_character, 64) AS word,
        list_transform([word, right(word, 16)], lambda part:
            CASE WHEN regexp_full_match(part, ' *(0x)?[0-9a-f]+ *') THEN
                try_cast('0x0' || ltrim(regexp_replace(trim(part), '^0x', ''), '0') AS UHUGEINT)
            END
        ) AS numbers
    FROM starts
)
SELECT
    chain, transaction_hash, log_index, (first_character // 64)::INTEGER AS word_index, word,
    try_cast(numbers[1]::VARCHAR AS DECIMAL(38, 0)) AS word_amount,
    try_cast(numbers[1] AS BIGINT) AS word_integer,
    try_cast(numbers[2] AS BIGINT) AS low_integer,
    '0x' || substr(word, 25) AS word_address
FROM words
