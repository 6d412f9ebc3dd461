SELECT airline_name, origin_airport, destination_airport,
       len(delays) AS flight_count,
       list_avg(delays) AS mean_delay,
       delays[(50 * len(delays) + 99) // 100] AS p50,
       delays[(90 * len(delays) + 99) // 100] AS p90,
       delays[(99 * len(delays) + 99) // 100] AS p99,
       delays[-1] AS max_delay
FROM (SELECT airline_name, origin_airport, destination_airport,
             list(arrival_delay ORDER BY arrival_delay) AS delays
      FROM curated
      WHERE arrival_delay IS NOT NULL
      GROUP BY ALL)
