-- The records of the finished CSV files, with each field also read as a decimal number.
SELECT
    *,
    list_transform(fields, lambda field: CASE
        WHEN regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(field AS DOUBLE)
    END) AS numbers
FROM ${file_lines}
WHERE place > 1 AND suffix(file_name, '.csv')
