SELECT (4 - grouping(year) - grouping(month) - grouping(airline_name)
          - grouping(origin_airport_name))::INTEGER AS depth,
       year, month, airline_name, origin_airport_name,
       count(*) AS flight_count,
       count(*) FILTER (arrival_delay <= 0) AS on_time_count,
       count(*) FILTER (total_delay > 0) AS delayed_count,
       count(*) FILTER (cancelled = 1) AS cancelled_count,
       count(DISTINCT tail_number) AS aircraft_count
FROM curated
GROUP BY ROLLUP (year, month, airline_name, origin_airport_name)
HAVING count(*) > 0
