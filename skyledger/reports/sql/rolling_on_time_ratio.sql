WITH daily AS (
    SELECT airline_name, origin_airport, event_date,
           count(*) AS n, count(*) FILTER (arrival_delay <= 0) AS on_time
    FROM curated
    WHERE event_date IS NOT NULL AND airline_name IS NOT NULL
    GROUP BY ALL)
SELECT d.airline_name, d.origin_airport, d.event_date,
       d.n AS flight_count,
       (sum(e.n) FILTER (e.event_date > d.event_date - 7))::BIGINT AS flights_7d,
       sum(e.n)::BIGINT AS flights_28d,
       sum(e.on_time) FILTER (e.event_date > d.event_date - 7) / flights_7d AS on_time_7d,
       sum(e.on_time) / flights_28d AS on_time_28d
FROM daily d
JOIN daily e ON e.airline_name = d.airline_name AND e.origin_airport = d.origin_airport
            AND e.event_date BETWEEN d.event_date - 27 AND d.event_date
GROUP BY d.airline_name, d.origin_airport, d.event_date, d.n
