WITH points AS (
    SELECT airline_name, distance, air_time FROM curated
    WHERE airline_name IS NOT NULL AND distance > 0 AND air_time > 0),
lines AS (
    SELECT airline_name,
           regr_intercept(air_time, distance) AS base_minutes,
           regr_slope(air_time, distance) AS minutes_per_mile
    FROM points
    GROUP BY ALL
    HAVING count(DISTINCT distance) > 1)
SELECT airline_name, count(*) AS flight_count, base_minutes, minutes_per_mile,
       sqrt(avg(pow(air_time - base_minutes - minutes_per_mile * distance, 2))) AS rmse
FROM points
LEFT JOIN lines USING (airline_name)
GROUP BY ALL
