SELECT count(*) AS total_unique_routes, airline_name
FROM curated
JOIN (SELECT origin_airport, destination_airport FROM curated GROUP BY ALL HAVING count(*) = 1)
USING (origin_airport, destination_airport)
GROUP BY ALL
