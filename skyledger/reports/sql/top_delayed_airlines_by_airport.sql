SELECT year, month, origin_airport,
       (row_number() OVER (rivals ORDER BY count(*) DESC, airline_name))::INTEGER AS place,
       airline_name,
       count(*) AS delayed_count,
       sum(total_delay)::BIGINT AS delay_minutes,
       count(*) / sum(count(*)) OVER rivals AS delayed_share
FROM curated
WHERE event_date IS NOT NULL AND airline_name IS NOT NULL AND total_delay > 0
GROUP BY year, month, origin_airport, airline_name
WINDOW rivals AS (PARTITION BY year, month, origin_airport)
QUALIFY place <= 3
