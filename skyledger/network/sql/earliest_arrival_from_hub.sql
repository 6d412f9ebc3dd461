WITH RECURSIVE legs AS (
    SELECT * FROM current_flights
    WHERE cancelled = 0 AND destination_airport IS NOT NULL
      AND scheduled_time > 0 AND planned_departure IS NOT NULL),
busiest AS (
    SELECT origin_airport AS hub FROM legs GROUP BY ALL ORDER BY count(*) DESC, hub LIMIT 1),
journeys AS (
    SELECT event_date, destination_airport AS airport, hub, planned_arrival AS arrival, 1 AS n
    FROM legs JOIN busiest ON origin_airport = hub
    UNION
    SELECT j.event_date, l.destination_airport, j.hub, l.planned_arrival, j.n + 1
    FROM journeys j
    JOIN legs l ON l.event_date = j.event_date AND l.origin_airport = j.airport
               AND l.planned_departure >= j.arrival + 30)
SELECT event_date, airport, hub, epoch_ms(arrival * 60000) AS earliest_arrival, n AS leg_count
FROM journeys
WHERE airport <> hub
QUALIFY row_number() OVER (PARTITION BY event_date, airport ORDER BY arrival, n) = 1
