SELECT cancellation_reason, count(*) AS flight_count, label
FROM flights
LEFT JOIN (VALUES ('A', 'Airline/Carrier'), ('B', 'Weather'),
                  ('C', 'National Air System'), ('D', 'Security')) reasons(code, label)
       ON code = cancellation_reason
WHERE cancellation_reason IS NOT NULL
GROUP BY ALL
