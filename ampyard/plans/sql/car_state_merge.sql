-- Saved cars after the telemetry: kept, patched while managed, replaced or inserted.
WITH reports AS (
    SELECT * FROM telemetry
    WHERE car_id <> ''
    QUALIFY row_number() OVER (PARTITION BY fleet_id, car_id ORDER BY seq DESC) = 1
), known AS (
    SELECT fleet_id, car_id, arg_max(priority, seq) AS priority, arg_max(x, seq) AS x, arg_max(y, seq) AS y
    FROM telemetry
    GROUP BY fleet_id, car_id
)
SELECT fleet_id, car_id, 'kept' AS change, car_group, current_soc, current_battery_kwh, priority, plugged_in,
    x, y, managed, emergency_charging, was_charging, sessions_used
FROM car_states ANTI JOIN reports USING (fleet_id, car_id)
UNION ALL
SELECT fleet_id, car_id, 'patched', s.car_group, s.current_soc, s.current_battery_kwh,
    coalesce(k.priority, s.priority), coalesce(r.plugged_in, false), coalesce(k.x, s.x), coalesce(k.y, s.y),
    true, s.emergency_charging, s.was_charging, s.sessions_used
FROM car_states s JOIN reports r USING (fleet_id, car_id) JOIN known k USING (fleet_id, car_id)
WHERE s.managed
UNION ALL
SELECT fleet_id, car_id, if(s.managed IS NULL, 'inserted', 'replaced'), r.car_group, r.current_soc,
    r.current_battery_kwh, r.priority, r.plugged_in, r.x, r.y, false, NULL, s.was_charging, s.sessions_used
FROM reports r LEFT JOIN car_states s USING (fleet_id, car_id)
WHERE s.managed IS NOT TRUE
