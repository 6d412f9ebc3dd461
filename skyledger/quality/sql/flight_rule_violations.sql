SELECT airline, rule, count(holds) AS checked, count(*) FILTER (NOT holds) AS violated
FROM (SELECT airline,
             unnest(['date', 'clock', 'flags', 'reason', 'weekday', 'elapsed', 'causes']) AS rule,
             unnest([
                 event_date IS NOT NULL,
                 coalesce(scheduled_departure BETWEEN 0 AND 2400 AND scheduled_departure % 100 < 60
                          AND scheduled_arrival BETWEEN 0 AND 2400
                          AND scheduled_arrival % 100 < 60, false),
                 coalesce(cancelled IN (0, 1) AND diverted IN (0, 1), false),
                 (cancellation_reason IS NOT NULL) = coalesce(cancelled = 1, false),
                 day_of_week = isodow(event_date),
                 elapsed_time = taxi_out::BIGINT + air_time + taxi_in,
                 arrival_delay = air_system_delay::BIGINT + security_delay + airline_delay
                                 + late_aircraft_delay + weather_delay]) AS holds
      FROM timed_flights)
GROUP BY ALL
