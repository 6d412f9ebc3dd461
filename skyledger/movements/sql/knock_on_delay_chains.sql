WITH marked AS (
    SELECT *, row_number() OVER itinerary AS leg,
           coalesce(late_aircraft_delay > 0
                    AND lag(arrival_delay) OVER itinerary > 0
                    AND lag(destination_airport) OVER itinerary = origin_airport
                    AND planned_departure - lag(planned_departure) OVER itinerary <= 1440,
                    false) AS inherits
    FROM current_flights
    WHERE cancelled = 0 AND tail_number IS NOT NULL AND planned_departure IS NOT NULL
    WINDOW itinerary AS (
        PARTITION BY tail_number
        ORDER BY planned_departure, event_date, airline, flight_number, origin_airport)),
rooted AS (
    SELECT *,
           max(leg) FILTER (NOT inherits) OVER (PARTITION BY tail_number ORDER BY leg) AS root_leg
    FROM marked)
SELECT r.event_date, r.airline, r.flight_number, r.origin_airport, r.tail_number,
       r.arrival_delay AS root_delay,
       count(*) AS follower_count,
       sum(f.late_aircraft_delay)::BIGINT AS inherited_minutes
FROM rooted r
JOIN rooted f ON f.tail_number = r.tail_number AND f.root_leg = r.leg AND f.inherits
GROUP BY ALL
