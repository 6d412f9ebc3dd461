SELECT f.airline,
       f.* EXCLUDE (airline) REPLACE (make_timestamp(epoch_us(landed_at)) AS landed_at),
       trim(a.airline, ' ') AS airline_name
FROM flights f
JOIN airlines a ON a.iata_code = f.airline
