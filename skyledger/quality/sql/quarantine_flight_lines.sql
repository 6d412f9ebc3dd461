WITH source_columns AS (
    SELECT column_name, data_type, ordinal_position AS position
    FROM information_schema.columns
    WHERE table_name = 'flights' AND ordinal_position <= 31),
data_lines AS (
    SELECT *, string_split(line_text, ',') AS fields
    FROM flight_lines
    WHERE trim(line_text, ' ' || chr(9)) <> ''
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) > 1),
faults AS (
    SELECT file_name, line_no, line_text, fields,
           arg_min(column_name, position) FILTER (
               data_type = 'INTEGER' AND fields[position] <> ''
               AND (NOT regexp_full_match(fields[position], '[+-]?[0-9]+')
                    OR try_cast(fields[position] AS INTEGER) IS NULL)) AS bad_integer,
           arg_min(column_name, position) FILTER (
               column_name IN ('airline', 'origin_airport', 'destination_airport')
               AND fields[position] = '') AS missing_code
    FROM data_lines, source_columns
    GROUP BY ALL),
dated AS (
    SELECT *, try_cast(fields[1] AS INTEGER) AS y, try_cast(fields[2] AS INTEGER) AS m,
           try_cast(fields[3] AS INTEGER) AS d,
           CASE WHEN y BETWEEN 1 AND 9999 AND m BETWEEN 1 AND 12 AND d BETWEEN 1 AND 31
                THEN try_cast(printf('%04d-%02d-%02d', y, m, d) AS DATE) END AS event_date
    FROM faults)
SELECT file_name, line_no, line_text,
       CASE WHEN len(fields) <> 31 THEN 'field_count'
            WHEN bad_integer IS NOT NULL THEN 'bad_integer'
            WHEN event_date IS NULL THEN 'bad_date'
            WHEN missing_code IS NOT NULL THEN 'missing_code' END AS reason,
       CASE reason WHEN 'bad_integer' THEN bad_integer
                   WHEN 'missing_code' THEN missing_code END AS bad_column
FROM dated
WHERE reason IS NOT NULL
