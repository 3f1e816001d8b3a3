-- Each station's last price, and the plugged-in cars of each policy whose last known station it is.
WITH reports AS (
    SELECT * FROM telemetry
    WHERE car_id <> ''
    QUALIFY row_number() OVER (PARTITION BY fleet_id, car_id ORDER BY seq DESC) = 1
), plugged AS (
    SELECT car_id, arg_max(station_id, c.seq) AS station_id
    FROM reports JOIN charging_commands c USING (car_id)
    WHERE plugged_in
    GROUP BY car_id
), cards AS (
    SELECT *,
        coalesce((SELECT arg_max(current_price, seq) FROM price_updates WHERE station_id = s.station_id), base_price)
            AS price,
        (SELECT count(*) FROM plugged WHERE station_id = s.station_id AND car_id ^@ prefix) AS cars
    FROM (SELECT *, unnest(['heuristic', 'ai']) AS policy, unnest(['h_car_', 'a_car_']) AS prefix FROM stations) s
)
SELECT fleet_id, station_id, policy, price,
    CASE WHEN price > base_price * 1.4 THEN 'high' WHEN price <= base_price * 1.05 THEN 'low'
        ELSE 'mid' END AS price_band,
    cars AS plugged_cars, if(capacity = 0, 0, 100 * cars // capacity)::INT AS used_pct,
    CASE WHEN capacity = 0 OR cars = 0 THEN 'empty' WHEN cars / capacity <= 0.4 THEN 'low'
        WHEN cars / capacity <= 0.8 THEN 'mid' ELSE 'high' END AS occupancy_band
FROM cards
