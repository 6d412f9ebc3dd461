WITH wanted AS (
    SELECT DISTINCT event_date, unnest([origin_airport, destination_airport]) AS code
    FROM timed_flights),
in_force AS (
    SELECT w.*, u.update_id,
           CASE WHEN u.update_id IS NOT NULL THEN trim(u.airport, ' ')
                ELSE (SELECT min(trim(airport, ' ')) FROM airports WHERE iata_code = w.code)
           END AS name
    FROM wanted w
    LEFT JOIN airport_updates u ON u.iata_code = w.code AND u.effective_date <= w.event_date
    QUALIFY row_number() OVER (PARTITION BY w.event_date, w.code
                               ORDER BY u.effective_date DESC, u.update_id DESC) = 1)
SELECT f.event_date, airline, flight_number, origin_airport, destination_airport,
       o.update_id AS origin_update_id, o.name AS origin_airport_name,
       d.update_id AS destination_update_id, d.name AS destination_airport_name
FROM timed_flights f
LEFT JOIN in_force o ON o.event_date = f.event_date AND o.code = origin_airport
LEFT JOIN in_force d ON d.event_date = f.event_date AND d.code = destination_airport
WHERE f.event_date IS NOT NULL
