WITH taxiing AS (
    SELECT event_date, airline, flight_number, origin_airport, taxi_out, actual_departure
    FROM current_flights
    WHERE taxi_out > 0 AND actual_departure IS NOT NULL)
SELECT f.event_date, f.airline, f.flight_number, f.origin_airport,
       epoch_ms(f.actual_departure * 60000) AS left_gate_at, f.taxi_out,
       count(*) - 1 AS queue_length
FROM taxiing f
JOIN taxiing o ON o.origin_airport = f.origin_airport
              AND o.actual_departure <= f.actual_departure
              AND f.actual_departure < o.actual_departure + o.taxi_out
GROUP BY ALL
