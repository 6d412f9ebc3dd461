WITH RECURSIVE links AS (
    SELECT origin_airport, destination_airport, min(distance) AS direct_miles
    FROM curated
    WHERE cancelled = 0 AND distance > 0
    GROUP BY ALL),
paths(from_airport, to_airport, cost) USING KEY (from_airport, to_airport) AS (
    SELECT origin_airport, destination_airport, [direct_miles::BIGINT, 1] FROM links
    UNION ALL
    SELECT p.from_airport, l.destination_airport, min([p.cost[1] + direct_miles, p.cost[2] + 1])
    FROM paths p
    JOIN links l ON l.origin_airport = p.to_airport
    LEFT JOIN recurring.paths k ON k.from_airport = p.from_airport
                               AND k.to_airport = l.destination_airport
    WHERE k.cost IS NULL OR [p.cost[1] + direct_miles, p.cost[2] + 1] < k.cost
    GROUP BY p.from_airport, l.destination_airport)
SELECT from_airport, to_airport, cost[1] AS miles, cost[2]::INTEGER AS leg_count, direct_miles
FROM paths
LEFT JOIN links ON origin_airport = from_airport AND destination_airport = to_airport
WHERE from_airport <> to_airport
