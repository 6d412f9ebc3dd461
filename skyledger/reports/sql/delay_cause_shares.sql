SELECT airline_name, year, month, cause,
       count(*) AS flight_count,
       sum(minutes)::BIGINT AS delay_minutes,
       sum(minutes) / sum(sum(minutes)) OVER (PARTITION BY airline_name, year, month)
           AS minutes_share
FROM (SELECT airline_name, year, month,
             unnest(['air_system', 'security', 'airline', 'late_aircraft', 'weather']) AS cause,
             unnest([air_system_delay, security_delay, airline_delay, late_aircraft_delay,
                     weather_delay]) AS minutes
      FROM curated
      WHERE event_date IS NOT NULL)
WHERE minutes > 0
GROUP BY airline_name, year, month, cause
