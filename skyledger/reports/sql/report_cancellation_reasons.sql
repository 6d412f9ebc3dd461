SELECT count(*) AS total_cancelled, label AS cancellation_reason, origin_airport_name
FROM curated c
LEFT JOIN (VALUES ('A', 'Airline/Carrier'), ('B', 'Weather'),
                  ('C', 'National Air System'), ('D', 'Security')) reasons(code, label)
       ON code = c.cancellation_reason
WHERE c.cancellation_reason IS NOT NULL
GROUP BY label, origin_airport_name
