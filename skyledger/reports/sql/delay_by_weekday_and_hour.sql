SELECT origin_airport,
       isodow(epoch_ms(planned_departure * 60000))::INTEGER AS weekday,
       hour(epoch_ms(planned_departure * 60000))::INTEGER AS departure_hour,
       count(*) AS flight_count,
       count(*) FILTER (departure_delay > 0) AS late_count,
       avg(departure_delay) AS mean_delay,
       stddev_samp(departure_delay) AS stddev_delay
FROM curated
WHERE planned_departure IS NOT NULL
GROUP BY ALL
