SELECT airline_name, origin_airport, destination_airport,
       count(*) AS flight_count,
       avg(scheduled_time) AS mean_scheduled_minutes,
       (sum(scheduled_time) - sum(elapsed_time)) / count(*) AS mean_padding_minutes,
       avg((elapsed_time > scheduled_time)::INTEGER) AS overrun_share,
       count(*) FILTER (departure_delay > 0 AND arrival_delay <= 0) AS rescued_count
FROM curated
WHERE airline_name IS NOT NULL AND scheduled_time > 0 AND elapsed_time > 0
GROUP BY ALL
