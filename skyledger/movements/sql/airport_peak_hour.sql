WITH movements AS (
    SELECT airport, moment, count(*) AS n
    FROM (SELECT unnest([origin_airport, destination_airport]) AS airport,
                 unnest([planned_departure, planned_arrival]) AS moment
          FROM current_flights)
    WHERE airport IS NOT NULL AND moment IS NOT NULL
    GROUP BY ALL),
hours AS (
    SELECT airport, epoch_ms(moment * 60000) AS start, n,
           sum(n) OVER (PARTITION BY airport ORDER BY moment
                        RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING) AS in_hour
    FROM movements)
SELECT airport, start::DATE AS movement_date,
       sum(n)::BIGINT AS movement_count,
       first(start ORDER BY in_hour DESC, start) AS peak_start,
       max(in_hour)::BIGINT AS peak_count
FROM hours
GROUP BY ALL
