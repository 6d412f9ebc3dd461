SELECT origin_airport, year, month,
       count(*) AS flight_count,
       count(*) FILTER (cancelled = 1) AS cancelled_count,
       cancelled_count / flight_count AS cancellation_rate,
       count(*) FILTER (cancelled = 1 AND cancellation_reason = 'A') AS carrier_count,
       count(*) FILTER (cancelled = 1 AND cancellation_reason = 'B') AS weather_count,
       count(*) FILTER (cancelled = 1 AND cancellation_reason = 'C') AS air_system_count,
       count(*) FILTER (cancelled = 1 AND cancellation_reason = 'D') AS security_count,
       count(*) FILTER (cancelled = 1 AND coalesce(cancellation_reason, '')
                                          NOT IN ('A', 'B', 'C', 'D')) AS other_count
FROM curated
WHERE event_date IS NOT NULL
GROUP BY origin_airport, year, month
