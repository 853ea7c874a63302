-- uses: run_parameters
-- Every delivered row in lower case. w0 to w9 and t1 to t3 hold all readings of a word or topic.
WITH lowered AS (
    SELECT
        raw_logs.* REPLACE (
            lower(address) AS address,
            list_transform(topics, lambda topic: lower(topic)) AS topics,
            lower(data) AS data
        ),
        block_timestamp >= start_date AS since_start,
        transaction_hash IS NOT NULL AND log_index IS NOT NULL AS has_key
    FROM raw_logs, run_parameters
    WHERE ingested_at < delivered_before
),
texts AS (
    SELECT *, [substr(data, 3 + 64 * n, 64) FOR n IN range(10)] || [topics[2], topics[3], topics[4]] AS texts
    FROM lowered
),
numbers AS (
    SELECT *, list_transform(texts, lambda hex_text: {
        'text': hex_text,
        'numbers': list_transform(
            [hex_text, right(hex_text, 16), left(hex_text, 16), '0x' || substr(hex_text, 27)],
            lambda part: CASE WHEN regexp_full_match(part, ' *(0x)?[0-9a-f]+ *') THEN
                try_cast('0x0' || ltrim(regexp_replace(trim(part), '^0x', ''), '0') AS UHUGEINT)
            END
        )
    }) AS numbers
    FROM texts
),
readings AS (
    SELECT * EXCLUDE (texts, numbers), list_transform(numbers, lambda x: {
        'text': x.text,
        'amount': try_cast(x.numbers[1]::VARCHAR AS DECIMAL(38, 0)),
        'whole': try_cast(x.numbers[1] AS BIGINT),
        'low': try_cast(x.numbers[2] AS BIGINT),
        'high': try_cast(x.numbers[3] AS BIGINT),
        'party_number': try_cast(x.numbers[4] AS BIGINT),
        'address': '0x' || substr(x.text, 25),
        'party': '0x' || substr(x.text, 27)
    }) AS r
    FROM numbers
)
SELECT
    readings.* EXCLUDE (r), event_name,
    r[1] AS w0, r[2] AS w1, r[3] AS w2, r[4] AS w3, r[5] AS w4,
    r[6] AS w5, r[7] AS w6, r[8] AS w7, r[9] AS w8, r[10] AS w9,
    r[11] AS t1, r[12] AS t2, r[13] AS t3,
    EXISTS (
        FROM bridge_registry e
        WHERE e.chain = readings.chain AND kind = 'contract' AND lower(entry) = readings.address
    ) OR EXISTS (
        FROM bridge_registry e
        WHERE e.chain = readings.chain AND kind = 'topic' AND lower(entry) = readings.topics[1]
    ) AS registered
FROM readings
LEFT JOIN event_signatures ON topic0 = topics[1]
