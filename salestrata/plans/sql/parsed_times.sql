-- Every readable time text of either transaction table, with its pattern and the time it names.
SELECT raw_text, pattern_no, parsed
FROM (
    SELECT
        raw_text,
        CASE
            WHEN regexp_full_match(raw_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN 1
            WHEN regexp_full_match(raw_text, '\d\d/\d\d/\d{4} \d\d:\d\d') THEN 2
            WHEN regexp_full_match(raw_text, '\d{4}/\d\d/\d\d') THEN 3
            WHEN regexp_full_match(raw_text, '\d\d-[A-Za-z]{3}-\d{4} \d\d:\d\d:\d\d') THEN 4
        END AS pattern_no,
        try_strptime(
            raw_text, ['%Y-%m-%d %H:%M:%S', '%m/%d/%Y %H:%M', '%Y/%m/%d', '%d-%b-%Y %H:%M:%S']
        ) AS parsed
    FROM (
        SELECT txn_timestamp AS raw_text FROM landed_transactions
        UNION
        SELECT txn_timestamp FROM incoming_transactions
    )
)
WHERE pattern_no IS NOT NULL AND year(parsed) >= 1
