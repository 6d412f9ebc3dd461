WITH daily AS (
    SELECT airline, event_date, count(*) AS n
    FROM timed_flights
    WHERE event_date IS NOT NULL AND airline IN (SELECT iata_code FROM airlines)
    GROUP BY ALL)
SELECT b.airline, b.event_date + 1 AS gap_start, a.event_date - 1 AS gap_end,
       (gap_end - gap_start + 1)::INTEGER AS missing_days,
       b.n AS rows_before, a.n AS rows_after
FROM daily b
ASOF JOIN daily a ON a.airline = b.airline AND b.event_date < a.event_date
WHERE missing_days > 0
