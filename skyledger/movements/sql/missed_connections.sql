SELECT a.airline, a.destination_airport AS airport, a.event_date,
       count(*) AS connection_count,
       count(*) FILTER (a.cancelled = 1 OR b.cancelled = 1 OR a.diverted = 1
                        OR b.actual_departure - a.actual_arrival < 30) AS missed_count
FROM current_flights a
JOIN current_flights b ON b.airline = a.airline
                      AND b.origin_airport = a.destination_airport
                      AND b.destination_airport <> a.origin_airport
                      AND b.planned_departure BETWEEN a.planned_arrival + 30
                                                  AND a.planned_arrival + 180
WHERE b.planned_arrival IS NOT NULL
GROUP BY ALL
