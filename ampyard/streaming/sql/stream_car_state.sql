-- Each reporting car's state: its last report, or for a managed car its saved state patched by its reports.
WITH reports AS (
    SELECT * FROM telemetry
    WHERE car_id <> ''
    QUALIFY row_number() OVER (PARTITION BY fleet_id, car_id ORDER BY seq DESC) = 1
), known AS (
    SELECT fleet_id, car_id, arg_max(priority, seq) AS priority, arg_max(x, seq) AS x, arg_max(y, seq) AS y
    FROM telemetry
    GROUP BY fleet_id, car_id
)
SELECT fleet_id, car_id, r.seq AS last_seq, coalesce(s.managed, false) AS managed,
    if(s.managed, s.current_soc, r.current_soc) AS current_soc,
    if(s.managed, s.current_battery_kwh, r.current_battery_kwh) AS current_battery_kwh,
    if(s.managed, coalesce(k.priority, s.priority), r.priority) AS priority,
    if(s.managed, coalesce(r.plugged_in, false), r.plugged_in) AS plugged_in,
    if(s.managed, coalesce(k.x, s.x), r.x) AS x,
    if(s.managed, coalesce(k.y, s.y), r.y) AS y
FROM reports r JOIN known k USING (fleet_id, car_id) LEFT JOIN car_states s USING (fleet_id, car_id)
