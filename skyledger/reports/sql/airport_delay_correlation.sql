WITH daily AS (
    SELECT origin_airport AS airport, event_date, sum(departure_delay) / count(*) AS delay
    FROM curated
    WHERE event_date IS NOT NULL AND departure_delay IS NOT NULL
    GROUP BY ALL)
SELECT a.airport AS airport_a, b.airport AS airport_b,
       count(*) AS day_count,
       CASE WHEN min(a.delay) < max(a.delay) AND min(b.delay) < max(b.delay)
            THEN corr(a.delay, b.delay) END AS correlation
FROM daily a
JOIN daily b ON a.event_date = b.event_date AND a.airport < b.airport
GROUP BY a.airport, b.airport
HAVING count(*) >= 30
