WITH tallies AS (
    SELECT least(origin_airport, destination_airport) AS airport_a,
           greatest(origin_airport, destination_airport) AS airport_b,
           airline_name, count(*) AS n
    FROM curated
    WHERE airline_name IS NOT NULL
    GROUP BY ALL)
SELECT airport_a, airport_b,
       sum(n)::BIGINT AS flight_count,
       count(*) AS airline_count,
       first(airline_name ORDER BY n DESC, airline_name) AS leader_name,
       max(part) AS leader_share,
       sum(part * part) AS concentration
FROM (SELECT *, n / sum(n) OVER (PARTITION BY airport_a, airport_b) AS part FROM tallies)
GROUP BY ALL
