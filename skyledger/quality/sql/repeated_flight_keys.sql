WITH keyed AS (
    SELECT * FROM timed_flights
    WHERE event_date IS NOT NULL AND airline IS NOT NULL
      AND flight_number IS NOT NULL AND origin_airport IS NOT NULL),
versions AS (
    SELECT event_date, airline, flight_number, origin_airport, count(*) AS version_count
    FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM keyed)
    GROUP BY ALL)
SELECT event_date, airline, flight_number, origin_airport,
       count(*) AS row_count,
       version_count,
       count(DISTINCT landed_at) AS delivery_count,
       make_timestamp(epoch_us(min(landed_at))) AS first_landed,
       make_timestamp(epoch_us(max(landed_at))) AS last_landed
FROM keyed
JOIN versions USING (event_date, airline, flight_number, origin_airport)
GROUP BY ALL
HAVING count(*) > 1
