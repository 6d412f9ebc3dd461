SELECT origin_airport_state, destination_airport_state,
       count(*) AS flight_count,
       count(DISTINCT (origin_airport, destination_airport)) AS route_count,
       sum(distance)::BIGINT AS miles,
       avg(total_delay) AS mean_total_delay
FROM curated
GROUP BY ALL
