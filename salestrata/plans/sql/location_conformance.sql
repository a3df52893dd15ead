-- DuckDB counts edits in bytes, so each pair is first rewritten with one byte per code point.
WITH spellings AS (
    SELECT customer_location, count(*) AS row_count, lower(trim(customer_location, ' ')) AS folded
    FROM landed_transactions
    GROUP BY customer_location
),
pairs AS (
    SELECT
        customer_location, location_name, folded, lower(trim(location_name, ' ')) AS name,
        list_distinct(string_split(folded || name, '')) AS alphabet
    FROM spellings
    JOIN known_locations ON abs(length(folded) - length(lower(trim(location_name, ' ')))) <= 2
    WHERE folded <> ''
),
best AS (
    SELECT *
    FROM (
        SELECT
            customer_location, location_name,
            levenshtein(
                array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(folded, '')], ''),
                array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(name, '')], '')
            ) AS edits
        FROM pairs
    )
    WHERE edits <= 2
    QUALIFY row_number() OVER (
        PARTITION BY customer_location
        ORDER BY customer_location <> location_name, edits, location_name
    ) = 1
)
SELECT
    customer_location, row_count,
    CASE
        WHEN coalesce(folded, '') = '' THEN 'missing'
        WHEN customer_location = location_name THEN 'exact'
        WHEN edits = 0 THEN 'folded'
        WHEN edits <= 2 THEN 'near'
        ELSE 'unknown'
    END AS match_kind,
    location_name AS matched_location
FROM spellings
LEFT JOIN best USING (customer_location)
