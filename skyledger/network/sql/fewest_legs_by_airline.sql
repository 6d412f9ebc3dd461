WITH RECURSIVE links AS (
    SELECT DISTINCT airline_name, origin_airport, destination_airport
    FROM curated
    WHERE cancelled = 0 AND airline_name IS NOT NULL),
paths(airline_name, from_airport, to_airport, leg_count)
    USING KEY (airline_name, from_airport, to_airport) AS (
    SELECT *, 1 FROM links
    UNION ALL
    SELECT DISTINCT p.airline_name, p.from_airport, l.destination_airport, p.leg_count + 1
    FROM paths p
    JOIN links l ON l.airline_name = p.airline_name AND l.origin_airport = p.to_airport
    ANTI JOIN recurring.paths k ON k.airline_name = p.airline_name
                               AND k.from_airport = p.from_airport
                               AND k.to_airport = l.destination_airport)
SELECT * FROM paths WHERE from_airport <> to_airport
