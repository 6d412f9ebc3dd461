SELECT airline, year, month,
       count(*) AS flight_count,
       avg((lag_days <= 1)::INTEGER) AS share_within_1d,
       avg((lag_days <= 7)::INTEGER) AS share_within_7d,
       avg((lag_days <= 30)::INTEGER) AS share_within_30d,
       max(lag_days)::INTEGER AS max_lag_days
FROM (SELECT *, make_timestamp(epoch_us(landed_at))::DATE - event_date AS lag_days
      FROM timed_flights
      WHERE event_date IS NOT NULL AND airline IS NOT NULL
        AND flight_number IS NOT NULL AND origin_airport IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY event_date, airline, flight_number, origin_airport
                                 ORDER BY landed_at) = 1)
GROUP BY ALL
