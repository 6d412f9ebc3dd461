WITH disrupted AS (
    SELECT origin_airport, event_date,
           count(*) AS n, count(*) FILTER (cancelled = 1 OR total_delay > 0) AS affected
    FROM curated
    WHERE event_date IS NOT NULL
    GROUP BY ALL
    HAVING affected / n >= 0.5),
starts AS (
    SELECT *, CASE WHEN lag(event_date) OVER (PARTITION BY origin_airport ORDER BY event_date)
                        IS DISTINCT FROM event_date - 1 THEN event_date END AS started
    FROM disrupted),
spells AS (
    SELECT *, max(started) OVER (PARTITION BY origin_airport ORDER BY event_date) AS spell_start
    FROM starts)
SELECT origin_airport, spell_start,
       max(event_date) AS spell_end,
       count(*)::INTEGER AS day_count,
       sum(n)::BIGINT AS flight_count,
       sum(affected)::BIGINT AS affected_count
FROM spells
GROUP BY ALL
