-- Both policies' results over the fleets of each band of cars per charger.
WITH loads AS (
    SELECT fleet_id, cars / chargers AS ratio
    FROM (SELECT fleet_id, count(*) AS cars FROM car_states GROUP BY fleet_id)
    JOIN (SELECT fleet_id, sum(capacity) AS chargers FROM stations GROUP BY fleet_id) USING (fleet_id)
    WHERE chargers > 0
), facts AS (
    SELECT DISTINCT seq, fleet_id, car_id, if(car_group = 'ai', 'ai', 'heuristic') AS policy,
        if(action = 'START_CHARGING', nullif(charging_price, 0) * 2.75 / 1000, NULL) AS cost,
        reason ILIKE '%emergency%' AS emergency, coalesce(new_soc, 0) AS soc
    FROM charging_commands
    WHERE action IN ('START_CHARGING', 'STOP_CHARGING')
)
SELECT CASE WHEN ratio < 3.3 THEN 'optimal' WHEN ratio < 8.2 THEN 'stressed'
        WHEN ratio <= 12.3 THEN 'saturated' ELSE 'paralysed' END AS zone,
    policy, count(DISTINCT fleet_id) AS fleet_count, count(DISTINCT car_id) AS car_count,
    count(cost) AS charge_events, coalesce(avg(cost), 0) AS avg_cost_eur,
    count(*) FILTER (emergency) AS emergencies, avg(soc) AS avg_soc
FROM facts JOIN loads USING (fleet_id)
GROUP BY ALL
