SELECT count(*) AS flight_count, year, month, airline_name, origin_airport_name
FROM curated
GROUP BY ALL
