-- Each start against all earlier updates of its station; the one that arrived last counts.
WITH updates AS (
    SELECT seq, arrived_at, current_price,
        coalesce(station_id, (SELECT min(s.station_id) FROM stations s WHERE s.fleet_id = u.fleet_id)) AS station_id
    FROM price_updates u
    WHERE current_price IS NOT NULL
), starts AS (
    SELECT DISTINCT seq, fleet_id, car_id, station_id, charging_price, ts
    FROM charging_commands
    WHERE action = 'START_CHARGING' AND station_id IS NOT NULL
)
SELECT c.seq, c.fleet_id, car_id, c.station_id, charging_price, u.seq AS price_seq,
    coalesce(current_price, price) AS live_price,
    coalesce(nullif(live_price, 0), base_price, 50) AS effective_price,
    effective_price * 2.75 / 1000 AS slot_cost_eur
FROM starts c
LEFT JOIN station_prices USING (station_id)
LEFT JOIN stations USING (station_id)
LEFT JOIN updates u ON u.station_id = c.station_id AND u.arrived_at <= c.ts
QUALIFY row_number() OVER (PARTITION BY c.seq ORDER BY u.arrived_at DESC, u.seq DESC) = 1
