-- Every data line with a map from its file's header names to its unquoted fields.
WITH split_lines AS (
    SELECT folder, file_name, line_no, line,
           [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM csv_lines
), named AS (
    SELECT data.folder, data.file_name, data.line, list_distinct(header.fields) AS names,
           [data.fields[list_position(header.fields, name)] FOR name IN names] AS texts
    FROM split_lines AS data
    LEFT JOIN split_lines AS header
      ON header.folder = data.folder AND header.file_name = data.file_name AND header.line_no = 1
    WHERE data.line_no <> 1 AND data.line <> ''
)
SELECT folder, file_name, line,
       map(names, [nullif(text, '') FOR text IN texts]) AS as_text,
       map(names, [CASE WHEN regexp_full_match(text, ' *[+-]?[0-9]+ *')
                        THEN try_cast(text AS BIGINT) END FOR text IN texts]) AS as_integer,
       map(names, [CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                         AND isfinite(try_cast(text AS DOUBLE))
                        THEN try_cast(text AS DOUBLE) END FOR text IN texts]) AS as_number,
       map(names, [CASE WHEN strftime(try_cast(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = text
                         AND length(text) = 19
                        THEN try_cast(text AS TIMESTAMP) END FOR text IN texts]) AS as_time
FROM named
