WITH positions AS (
    SELECT iata_code, try_cast(latitude AS DOUBLE) AS lat, try_cast(longitude AS DOUBLE) AS lon,
           [cos(radians(lat)) * cos(radians(lon)), cos(radians(lat)) * sin(radians(lon)),
            sin(radians(lat))] AS point
    FROM airports
    WHERE regexp_full_match(latitude, '-?[0-9]+(\.[0-9]+)?') AND abs(lat) <= 90
      AND regexp_full_match(longitude, '-?[0-9]+(\.[0-9]+)?') AND abs(lon) <= 180
    QUALIFY row_number() OVER (PARTITION BY iata_code ORDER BY lat, lon) = 1),
measured AS (
    SELECT origin_airport, destination_airport, distance,
           2 * 3958.8 * atan2(list_distance(o.point, d.point),
                              list_distance(o.point, [-x FOR x IN d.point])) AS great_circle_miles
    FROM flights
    JOIN positions o ON o.iata_code = origin_airport
    JOIN positions d ON d.iata_code = destination_airport)
SELECT origin_airport, destination_airport, great_circle_miles,
       count(*) AS flight_count,
       count(*) FILTER (distance IS NULL) AS missing_count,
       count(*) FILTER (abs(distance - great_circle_miles) > 0.05 * great_circle_miles)
           AS mismatch_count
FROM measured
GROUP BY ALL
