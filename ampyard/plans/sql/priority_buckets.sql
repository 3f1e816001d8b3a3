-- Each car's bucket and its turn at the chargers.
WITH cars AS (
    SELECT fleet_id, car_id, coalesce(current_soc, 1) AS soc, emergency_charging,
        if(list_contains(reserved_slots, interval_idx) AND station_id IN (SELECT station_id FROM stations),
            station_id, NULL) AS reserved_station_id
    FROM car_states JOIN fleets USING (fleet_id) LEFT JOIN car_plans USING (car_id)
), ranked AS (
    SELECT *, CASE WHEN soc < 0.15 OR (emergency_charging AND soc < 0.5) THEN 1
        WHEN reserved_station_id IS NOT NULL THEN 2 ELSE 3 END AS tier
    FROM cars
)
SELECT fleet_id, car_id, ['emergency', 'reserved', 'opportunistic'][tier] AS bucket, reserved_station_id,
    row_number() OVER (PARTITION BY fleet_id ORDER BY tier, soc, car_id) AS turn
FROM ranked
