WITH versions AS (
    SELECT * EXCLUDE (planned_departure, planned_arrival, actual_departure, actual_arrival)
    FROM timed_flights
    WHERE event_date IS NOT NULL AND airline IS NOT NULL
      AND flight_number IS NOT NULL AND origin_airport IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_date, airline, flight_number, origin_airport, landed_at
        ORDER BY
            day_of_week DESC, tail_number DESC, destination_airport DESC,
            scheduled_departure DESC, departure_time DESC, departure_delay DESC, taxi_out DESC,
            wheels_off DESC, scheduled_time DESC, elapsed_time DESC, air_time DESC, distance DESC,
            wheels_on DESC, taxi_in DESC, scheduled_arrival DESC, arrival_time DESC,
            arrival_delay DESC, diverted DESC, cancelled DESC, cancellation_reason DESC,
            air_system_delay DESC, security_delay DESC, airline_delay DESC,
            late_aircraft_delay DESC, weather_delay DESC) = 1),
as_text AS (
    SELECT event_date, airline, flight_number, origin_airport, landed_at,
           CAST(COLUMNS(* EXCLUDE (event_date, airline, flight_number, origin_airport, landed_at))
                AS VARCHAR)
    FROM versions
    QUALIFY count(*) OVER (PARTITION BY event_date, airline, flight_number, origin_airport) > 1),
cells AS (
    FROM as_text UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (
        COLUMNS(* EXCLUDE (event_date, airline, flight_number, origin_airport, landed_at)))))
SELECT event_date, airline, flight_number, origin_airport,
       make_timestamp(epoch_us(cells.landed_at)) AS landed_at,
       column_name, lag(new_value) OVER history AS old_value, new_value
FROM cells
WINDOW history AS (PARTITION BY event_date, airline, flight_number, origin_airport, column_name
                   ORDER BY cells.landed_at)
QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value
