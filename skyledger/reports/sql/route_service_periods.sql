WITH daily AS (
    SELECT airline_name, origin_airport, destination_airport, event_date, count(*) AS n
    FROM curated
    WHERE cancelled = 0 AND event_date IS NOT NULL AND airline_name IS NOT NULL
    GROUP BY ALL),
openings AS (
    SELECT * FROM daily d
    WHERE NOT EXISTS (
        SELECT 1 FROM daily e
        WHERE e.airline_name = d.airline_name AND e.origin_airport = d.origin_airport
          AND e.destination_airport = d.destination_airport
          AND e.event_date BETWEEN d.event_date - 29 AND d.event_date - 1))
SELECT d.airline_name, d.origin_airport, d.destination_airport,
       o.event_date AS first_date, max(d.event_date) AS last_date,
       count(*) AS days_flown, sum(d.n)::BIGINT AS flight_count
FROM daily d
ASOF JOIN openings o ON o.airline_name = d.airline_name AND o.origin_airport = d.origin_airport
                    AND o.destination_airport = d.destination_airport
                    AND d.event_date >= o.event_date
GROUP BY ALL
