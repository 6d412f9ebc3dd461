-- Curated flights, followed by their time of delivery and their planned departure.
SELECT f.* EXCLUDE (airline, landed_at,
                    planned_departure, planned_arrival, actual_departure, actual_arrival),
       trim(a.airline, ' ') AS airline_name,
       try_cast(f.arrival_delay::BIGINT + f.departure_delay AS INTEGER) AS total_delay,
       trim(o.airport, ' ') AS origin_airport_name,
       o.city AS origin_airport_city,
       o.state AS origin_airport_state,
       o.country AS origin_airport_country,
       o.latitude AS origin_airport_latitude,
       o.longitude AS origin_airport_longitude,
       trim(d.airport, ' ') AS destination_airport_name,
       d.city AS destination_airport_city,
       d.state AS destination_airport_state,
       d.country AS destination_airport_country,
       d.latitude AS destination_airport_latitude,
       d.longitude AS destination_airport_longitude,
       f.landed_at,
       f.planned_departure
FROM timed_flights f
JOIN airlines a ON a.iata_code = f.airline
JOIN airports o ON o.iata_code = f.origin_airport
JOIN airports d ON d.iata_code = f.destination_airport
