SELECT c.event_date, c.airline, c.flight_number, c.origin_airport, c.destination_airport,
       n.airline AS next_airline,
       n.flight_number AS next_flight_number,
       epoch_ms(n.planned_departure * 60000) AS next_departure,
       n.planned_departure - c.planned_departure AS wait_minutes
FROM current_flights c
LEFT JOIN current_flights n ON n.origin_airport = c.origin_airport
                           AND n.destination_airport = c.destination_airport
                           AND n.planned_departure > c.planned_departure
                           AND n.cancelled = 0
WHERE c.cancelled = 1 AND c.destination_airport IS NOT NULL AND c.planned_departure IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c.event_date, c.airline, c.flight_number, c.origin_airport
                           ORDER BY n.planned_departure, n.airline, n.flight_number) = 1
