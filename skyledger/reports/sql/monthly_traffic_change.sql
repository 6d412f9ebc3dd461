WITH monthly AS (
    SELECT airline_name, origin_airport, year, month, 12 * year + month AS number, count(*) AS n
    FROM curated
    WHERE event_date IS NOT NULL AND airline_name IS NOT NULL
    GROUP BY ALL)
SELECT m.airline_name, m.origin_airport, m.year, m.month,
       m.n AS flight_count,
       coalesce(p.n, 0) AS previous_month_count,
       coalesce(y.n, 0) AS previous_year_count,
       (m.n - p.n) / p.n AS month_change,
       (m.n - y.n) / y.n AS year_change
FROM monthly m
LEFT JOIN monthly p ON p.airline_name = m.airline_name AND p.origin_airport = m.origin_airport
                   AND p.number = m.number - 1
LEFT JOIN monthly y ON y.airline_name = m.airline_name AND y.origin_airport = m.origin_airport
                   AND y.number = m.number - 12
