WITH RECURSIVE links AS (
    SELECT DISTINCT airline_name, event_date,
           unnest([origin_airport, destination_airport]) AS airport,
           unnest([destination_airport, origin_airport]) AS neighbour
    FROM curated
    WHERE cancelled = 0 AND event_date IS NOT NULL AND airline_name IS NOT NULL),
reach AS (
    SELECT airline_name, event_date, airport, airport AS reached FROM links
    UNION
    SELECT r.airline_name, r.event_date, r.airport, l.neighbour
    FROM reach r
    JOIN links l ON l.airline_name = r.airline_name AND l.event_date = r.event_date
                AND l.airport = r.reached)
SELECT airline_name, event_date, airport,
       min(reached) AS component, count(DISTINCT reached) AS component_size
FROM reach
GROUP BY ALL
