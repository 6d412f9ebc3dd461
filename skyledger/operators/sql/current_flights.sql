-- The latest version of each flight. In descending order DuckDB puts nulls last.
SELECT *
FROM timed_flights
WHERE event_date IS NOT NULL AND airline IS NOT NULL
  AND flight_number IS NOT NULL AND origin_airport IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_date, airline, flight_number, origin_airport
    ORDER BY landed_at DESC,
             day_of_week DESC, tail_number DESC, destination_airport DESC,
             scheduled_departure DESC, departure_time DESC, departure_delay DESC, taxi_out DESC,
             wheels_off DESC, scheduled_time DESC, elapsed_time DESC, air_time DESC,
             distance DESC, wheels_on DESC, taxi_in DESC, scheduled_arrival DESC,
             arrival_time DESC, arrival_delay DESC, diverted DESC, cancelled DESC,
             cancellation_reason DESC, air_system_delay DESC, security_delay DESC,
             airline_delay DESC, late_aircraft_delay DESC, weather_delay DESC) = 1
