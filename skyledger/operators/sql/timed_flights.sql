-- Flights with their date, and their four times as minutes since 1970-01-01 00:00 UTC.
SELECT *,
       CASE WHEN year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND day BETWEEN 1 AND 31
            THEN try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE) END AS event_date,
       CASE WHEN scheduled_departure BETWEEN 0 AND 2400 AND scheduled_departure % 100 < 60
            THEN (event_date - DATE '1970-01-01') * 1440
                 + scheduled_departure // 100 * 60 + scheduled_departure % 100
       END AS planned_departure,
       planned_departure + scheduled_time AS planned_arrival,
       planned_departure + departure_delay AS actual_departure,
       planned_arrival + arrival_delay AS actual_arrival
FROM flights
