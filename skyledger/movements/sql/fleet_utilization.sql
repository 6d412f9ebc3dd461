SELECT airline, event_date,
       count(DISTINCT tail_number) AS aircraft_count,
       count(*) AS flight_count,
       sum(minutes) / aircraft_count AS mean_block_minutes,
       max(aircraft_minutes)::BIGINT AS max_block_minutes
FROM (SELECT *, CASE WHEN elapsed_time > 0 THEN elapsed_time ELSE 0 END AS minutes,
             sum(minutes) OVER (PARTITION BY airline, event_date, tail_number) AS aircraft_minutes
      FROM current_flights
      WHERE cancelled = 0 AND tail_number IS NOT NULL)
GROUP BY airline, event_date
