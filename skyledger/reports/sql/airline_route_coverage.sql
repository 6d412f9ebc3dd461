WITH served AS (
    SELECT airline_name, origin_airport, destination_airport,
           count(*) OVER (PARTITION BY origin_airport, destination_airport) AS rivals
    FROM (SELECT DISTINCT airline_name, origin_airport, destination_airport FROM curated)
    WHERE airline_name IS NOT NULL)
SELECT airline_name,
       count(*) AS route_count,
       count(*) FILTER (rivals = 1) AS exclusive_route_count,
       len(list_distinct(list(origin_airport) || list(destination_airport))) AS airport_count,
       (rank() OVER (ORDER BY count(*) DESC))::INTEGER AS coverage_rank
FROM served
GROUP BY airline_name
