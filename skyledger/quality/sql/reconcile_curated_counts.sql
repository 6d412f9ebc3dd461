SELECT year, month,
       count(*) AS source_rows,
       count(*) FILTER (a = 0) AS no_airline,
       count(*) FILTER (a > 0 AND o = 0) AS no_origin,
       count(*) FILTER (a > 0 AND o > 0 AND d = 0) AS no_destination,
       sum(greatest(a * o * d - 1, 0))::BIGINT AS extra_rows,
       sum(a * o * d)::BIGINT AS curated_rows
FROM (SELECT year, month,
             (SELECT count(*) FROM airlines WHERE iata_code = f.airline) AS a,
             (SELECT count(*) FROM airports WHERE iata_code = f.origin_airport) AS o,
             (SELECT count(*) FROM airports WHERE iata_code = f.destination_airport) AS d
      FROM flights f)
GROUP BY ALL
