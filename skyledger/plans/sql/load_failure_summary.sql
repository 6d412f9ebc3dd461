WITH runs AS (
    SELECT *, id = max(id) OVER (PARTITION BY etl_name) AS steers FROM run_history)
SELECT r.etl_name,
       count(DISTINCT r.id) AS ledger_rows,
       count(e.id) AS failures,
       count(DISTINCT e.run_id) AS failed_runs,
       make_timestamp(epoch_us(max(e.date_time))) AS last_failure,
       count(e.id) FILTER (r.steers AND r.is_active = 'Y') > 0 AS stuck
FROM runs r
FULL JOIN exception_log e ON e.run_id = r.id
GROUP BY r.etl_name
