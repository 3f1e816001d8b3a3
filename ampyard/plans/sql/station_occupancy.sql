-- The cars with a start at a station that none of their stops follows.
WITH present AS (
    SELECT DISTINCT station_id, car_id
    FROM charging_commands c
    WHERE action = 'START_CHARGING' AND NOT EXISTS (
        SELECT 1 FROM charging_commands WHERE car_id = c.car_id AND action = 'STOP_CHARGING' AND seq > c.seq
    )
)
SELECT fleet_id, station_id, count(car_id) AS active_chargers,
    coalesce(list(car_id ORDER BY car_id) FILTER (car_id IS NOT NULL), []) AS car_ids,
    active_chargers > capacity AS over_capacity
FROM stations LEFT JOIN present USING (station_id)
GROUP BY fleet_id, station_id, capacity
