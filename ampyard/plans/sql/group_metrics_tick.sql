-- Both policies' metrics per fleet and tick, from each car's last command in it.
WITH deciding AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, ts) AS tick_start
    FROM charging_commands
    WHERE action IN ('START_CHARGING', 'STOP_CHARGING')
    QUALIFY row_number() OVER (PARTITION BY fleet_id, car_id, tick_start ORDER BY seq DESC) = 1
), facts AS (
    SELECT fleet_id, tick_start, car_id, if(car_group = 'ai', 'ai', 'heuristic') AS policy,
        if(action = 'START_CHARGING', nullif(charging_price, 0) * 2.75 / 1000, NULL) AS cost,
        reason ILIKE '%emergency%' AS emergency, coalesce(new_soc, 0) AS soc
    FROM deciding
), groups AS (
    SELECT DISTINCT fleet_id, tick_start, unnest(['heuristic', 'ai']) AS policy FROM deciding
)
SELECT fleet_id, tick_start, policy, count(car_id) AS car_count, count(cost) AS charge_count,
    count(*) FILTER (emergency) AS emergency_count, coalesce(sum(cost), 0) AS total_cost_eur,
    coalesce(avg(cost), 0) AS avg_cost_eur, coalesce(avg(soc), 0) AS avg_soc
FROM groups LEFT JOIN facts USING (fleet_id, tick_start, policy)
GROUP BY fleet_id, tick_start, policy
