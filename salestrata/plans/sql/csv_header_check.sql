WITH files AS (
    SELECT
        file_name,
        list_filter(regexp_split_to_array(file_text, '\r?\n'), lambda line: line <> '') AS lines,
        coalesce(string_split(
            translate(lines[1], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ','
        ), []) AS header,
        [
            'transaction_id', 'customer_id', 'product_id', 'txn_timestamp', 'quantity', 'price',
            'customer_location'
        ] AS expected
    FROM dropped_files
    WHERE ends_with(file_name, '.csv')
)
SELECT
    file_name,
    list_sort(header) = list_sort(expected) AS accepted,
    coalesce(array_to_string(
        list_sort(list_filter(expected, lambda name: NOT list_contains(header, name))), ','
    ), '') AS missing_columns,
    coalesce(array_to_string(list_sort(list_distinct(
        list_filter(header, lambda name: NOT list_contains(expected, name))
    )), ','), '') AS unknown_columns,
    greatest(len(lines) - 1, 0) AS data_lines
FROM files
