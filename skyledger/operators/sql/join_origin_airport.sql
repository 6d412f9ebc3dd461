SELECT origin_airport,
       f.* EXCLUDE (origin_airport) REPLACE (make_timestamp(epoch_us(landed_at)) AS landed_at),
       trim(airport, ' ') AS origin_airport_name,
       city AS origin_airport_city,
       state AS origin_airport_state,
       country AS origin_airport_country,
       latitude AS origin_airport_latitude,
       longitude AS origin_airport_longitude
FROM flights f
JOIN airports ON iata_code = origin_airport
