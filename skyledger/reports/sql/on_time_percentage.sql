SELECT *, (rank() OVER (ORDER BY on_time_percent DESC))::INTEGER AS on_time_rank
FROM (SELECT airline_name,
             count(*) AS flight_count,
             count(*) FILTER (arrival_delay <= 0) AS on_time_count,
             100 * on_time_count / flight_count AS on_time_percent
      FROM curated
      WHERE year = 2015 AND airline_name IS NOT NULL
      GROUP BY airline_name)
