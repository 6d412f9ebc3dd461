SELECT destination_airport,
       f.* EXCLUDE (destination_airport) REPLACE (make_timestamp(epoch_us(landed_at)) AS landed_at),
       trim(airport, ' ') AS destination_airport_name,
       city AS destination_airport_city,
       state AS destination_airport_state,
       country AS destination_airport_country,
       latitude AS destination_airport_latitude,
       longitude AS destination_airport_longitude
FROM flights f
JOIN airports ON iata_code = destination_airport
