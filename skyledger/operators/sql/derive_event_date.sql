SELECT year, month, day, count(*) AS flight_count, event_date FROM timed_flights GROUP BY ALL
