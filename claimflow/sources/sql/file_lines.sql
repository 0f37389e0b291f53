-- The lines of every file that aren't blank, numbered from the header on and split into fields.
SELECT
    *,
    row_number() OVER (PARTITION BY dataset, file_name ORDER BY line_no) AS place,
    list_transform(
        regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1),
        lambda field: nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')
    ) AS fields
FROM landing_lines
WHERE trim(line, ' ') <> ''
