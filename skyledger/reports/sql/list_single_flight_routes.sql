SELECT origin_airport, destination_airport, airline_name, event_date, flight_number
FROM curated
QUALIFY count(*) OVER (PARTITION BY origin_airport, destination_airport) = 1
