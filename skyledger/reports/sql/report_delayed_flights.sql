SELECT count(*) AS delayed_flights_count, airline_name
FROM curated
WHERE total_delay > 0
GROUP BY ALL
