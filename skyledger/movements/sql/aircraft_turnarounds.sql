SELECT event_date, airline, flight_number, origin_airport, tail_number,
       lag(destination_airport) OVER itinerary AS previous_destination,
       actual_departure - lag(actual_arrival) OVER itinerary AS ground_minutes,
       CASE WHEN ground_minutes < 0 THEN 'overlap'
            WHEN previous_destination <> origin_airport THEN 'gap'
            ELSE 'ok' END AS status
FROM current_flights
WHERE cancelled = 0 AND tail_number IS NOT NULL AND destination_airport IS NOT NULL
  AND actual_departure IS NOT NULL AND actual_arrival IS NOT NULL
WINDOW itinerary AS (PARTITION BY tail_number
                     ORDER BY actual_departure, event_date, airline, flight_number, origin_airport)
QUALIFY previous_destination IS NOT NULL
