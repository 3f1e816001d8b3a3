-- Lines from plugged-in cars to their last known station, and from travelling cars to their target.
WITH reports AS (
    SELECT * FROM telemetry
    WHERE car_id <> ''
    QUALIFY row_number() OVER (PARTITION BY fleet_id, car_id ORDER BY seq DESC) = 1
), assigned AS (
    SELECT car_id, arg_max(station_id, seq) AS station_id FROM charging_commands GROUP BY car_id
)
SELECT r.fleet_id, car_id, 'charging' AS kind, station_id,
    coalesce(r.x, 5) AS from_x, coalesce(r.y, 5) AS from_y, s.x AS to_x, s.y AS to_y
FROM reports r JOIN assigned USING (car_id) JOIN stations s USING (station_id)
WHERE plugged_in
UNION ALL
SELECT fleet_id, car_id, 'transit', NULL, coalesce(x, 5), coalesce(y, 5), target_x, target_y
FROM reports
WHERE in_transit AND target_x IS NOT NULL
