WITH observed AS (
    SELECT DISTINCT *, EXISTS (SELECT 1 FROM airports WHERE iata_code = code) AS listed
    FROM (SELECT airline, flight_number, scheduled_departure,
                 unnest(['origin', 'destination']) AS role,
                 unnest([origin_airport, destination_airport]) AS code
          FROM flights)
    WHERE COLUMNS(*) IS NOT NULL),
tallies AS (
    SELECT u.code AS unknown_code, l.code AS candidate, count(l.code) AS n
    FROM observed u
    LEFT JOIN (SELECT * FROM observed WHERE listed) l
        USING (role, airline, flight_number, scheduled_departure)
    WHERE NOT u.listed
    GROUP BY ALL)
SELECT unknown_code,
       first(candidate ORDER BY n DESC, candidate) AS suggested_code,
       max(n) AS votes,
       sum(n)::BIGINT AS total_votes
FROM tallies
GROUP BY ALL
