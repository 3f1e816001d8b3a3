-- The saved board against the board that each car's last start or stop announces.
WITH newest AS (
    SELECT car_id, seq, reserved_slots
    FROM charging_commands
    WHERE action IN ('START_CHARGING', 'STOP_CHARGING')
    QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY seq DESC) = 1
), announced AS (
    SELECT car_id, newest.reserved_slots, coalesce((
        SELECT arg_max(c.station_id, c.seq) FROM charging_commands c
        WHERE c.car_id = newest.car_id AND c.action = 'SET_TARGET' AND c.seq < newest.seq
    ), car_plans.station_id) AS station_id
    FROM newest LEFT JOIN car_plans USING (car_id)
), new_board AS (
    SELECT station_id, slot_idx, car_id FROM bookings ANTI JOIN newest USING (car_id)
    UNION
    SELECT station_id, unnest(reserved_slots), car_id FROM announced WHERE station_id IS NOT NULL
)
SELECT station_id, slot_idx, car_id,
    CASE WHEN was AND stays THEN 'kept' WHEN stays THEN 'added' ELSE 'removed' END AS change
FROM (SELECT DISTINCT *, true AS was FROM bookings)
FULL JOIN (SELECT *, true AS stays FROM new_board) USING (station_id, slot_idx, car_id)
