WITH entries AS (
    SELECT * FROM (
        SELECT 'airlines' AS lookup, iata_code AS code, trim(airline, ' ') AS name FROM airlines
        UNION ALL SELECT 'airports', iata_code, trim(airport, ' ') FROM airports)
    WHERE code IS NOT NULL),
conflicts AS (
    SELECT lookup, code, count(*) AS lookup_rows, count(DISTINCT name) AS name_count,
           bool_or(EXISTS (SELECT 1 FROM entries o
                           WHERE o.lookup = e.lookup AND o.name = e.name AND o.code <> e.code))
               AS shares_name
    FROM entries e
    GROUP BY lookup, code
    HAVING lookup_rows > 1 OR shares_name)
SELECT *,
       (SELECT count(*) FROM flights
        WHERE CASE lookup WHEN 'airlines' THEN airline = code
                          ELSE origin_airport = code OR destination_airport = code END)
           AS flight_count
FROM conflicts
