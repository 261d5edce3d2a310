-- Every data line of a known table with its fields, its first fault and its file's verdict.
WITH cut AS (
    SELECT file_path, line_no, line_text, table_name, width,
        list_transform(
            string_split(if(ends_with(line_text, chr(13)), line_text[:-2], line_text), ','),
            lambda field: nullif(field, '')
        ) AS f
    FROM extract_lines
    JOIN (SELECT table_name, count(*) AS width FROM $declared_columns GROUP BY ALL)
        ON starts_with(file_path, table_name || '/')
    WHERE line_no <> 1
), cells AS (
    SELECT file_path, line_no, column_no, column_name, data_type, f[column_no] AS field
    FROM cut JOIN $declared_columns USING (table_name)
    WHERE len(f) = width
), faults AS (
    SELECT file_path, line_no, arg_min(column_name, column_no) AS column_name,
        arg_min(if(data_type = 'string', 'too_long', 'bad_value'), column_no) AS fault
    FROM cells
    WHERE field IS NOT NULL AND NOT CASE data_type
        WHEN 'string' THEN length(field) <= 50
        WHEN 'int' THEN regexp_full_match(field, '[+-]?[0-9]+')
            AND try_cast(field AS INT) IS NOT NULL
        WHEN 'bigint' THEN regexp_full_match(field, '[+-]?[0-9]+')
            AND try_cast(field AS BIGINT) IS NOT NULL
        ELSE regexp_full_match(field, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            AND (data_type <> 'date' OR length(field) = 10)
            AND field >= '0001' AND try_cast(field[:10] AS DATE) IS NOT NULL
    END
    GROUP BY ALL
)
SELECT file_path, line_no, line_text, table_name, f, column_name,
    if(len(f) <> width, 'field_count', fault) AS reason,
    count(reason) OVER (PARTITION BY file_path) > 10 AS file_refused
FROM cut LEFT JOIN faults USING (file_path, line_no)
