WITH steering AS (
    SELECT etl_name, id AS run_id,
           CASE WHEN regexp_full_match(filter_col1_value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND filter_col1_value >= '0001' THEN try_cast(filter_col1_value AS DATE)
           END AS stored_date,
           CASE WHEN is_active <> 'Y' OR skip_execution <> 'N' THEN 'none'
                WHEN full_load IN ('Y', 'y') THEN 'full'
                WHEN upper(filter_col1_name) = 'EVENT_DATE'
                 AND (filter_col1_value IS NULL OR stored_date IS NOT NULL) THEN 'delta'
                ELSE 'fail' END AS action
    FROM run_history
    QUALIFY row_number() OVER (PARTITION BY etl_name ORDER BY id DESC) = 1)
SELECT etl_name, run_id, action,
       count(c.origin_airport) AS row_count,
       coalesce(max(event_date), CASE action WHEN 'delta' THEN stored_date END) AS next_watermark
FROM steering
LEFT JOIN curated c
       ON action = 'full'
       OR (action = 'delta' AND (stored_date IS NULL OR event_date > stored_date))
GROUP BY etl_name, run_id, action, stored_date
