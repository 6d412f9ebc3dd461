WITH used AS (
    SELECT event_date,
           unnest(['airline', 'origin', 'destination']) AS role,
           unnest([airline, origin_airport, destination_airport]) AS code
    FROM timed_flights),
listed AS (
    SELECT 'airline' AS role, iata_code FROM airlines
    UNION SELECT unnest(['origin', 'destination']), iata_code FROM airports),
unmatched AS (
    SELECT role, code, count(*) AS flight_count,
           min(event_date) AS first_date, max(event_date) AS last_date
    FROM used u
    WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.role = u.role AND iata_code = code)
    GROUP BY ALL)
SELECT *,
       EXISTS (SELECT 1 FROM listed l
               WHERE l.role = u.role
                 AND iata_code = translate(trim(code, ' '), 'abcdefghijklmnopqrstuvwxyz',
                                           'ABCDEFGHIJKLMNOPQRSTUVWXYZ')) AS repairable
FROM unmatched u
