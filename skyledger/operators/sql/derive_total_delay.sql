SELECT try_cast(arrival_delay::BIGINT + departure_delay AS INTEGER) AS total_delay,
       count(*) AS flight_count
FROM flights
GROUP BY ALL
