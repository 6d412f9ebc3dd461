WITH cells AS (
    FROM (SELECT COLUMNS(* EXCLUDE (landed_at))::VARCHAR FROM flights)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*))))
SELECT column_name,
       count(name) AS row_count,
       count(name) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       min(try_cast(value AS INTEGER)) FILTER (data_type = 'INTEGER') AS min_value,
       max(try_cast(value AS INTEGER)) FILTER (data_type = 'INTEGER') AS max_value,
       (max(length(value)) FILTER (data_type = 'VARCHAR'))::INTEGER AS max_length
FROM information_schema.columns
LEFT JOIN cells ON name = column_name
WHERE table_name = 'flights' AND column_name <> 'landed_at'
GROUP BY column_name
