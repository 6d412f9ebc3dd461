SELECT round(punctual.n / everything.n, 6) AS ontime_percnt, airline_name
FROM (SELECT airline_name, count(*) AS n FROM curated GROUP BY ALL) everything
JOIN (SELECT airline_name, count(*) AS n FROM curated WHERE arrival_delay <= 0
      GROUP BY ALL) punctual
USING (airline_name)
