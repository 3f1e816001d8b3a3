-- The group metrics of status messages added up, over all time and over each fleet's last date.
WITH objects AS (
    SELECT DISTINCT seq, fleet_id, arrived_at, topic, try_cast(payload AS JSON) AS body
    FROM topic_messages
    WHERE json_type(body) = 'OBJECT'
), statuses AS (
    SELECT fleet_id, body, arrived_at::DATE = max(arrived_at::DATE) OVER (PARTITION BY fleet_id) AS recent
    FROM objects
    WHERE topic = 'charging_commands' AND (body->>'type') = 'RESERVATION_STATUS'
), figures AS (
    SELECT fleet_id, policy, unnest(if(recent, ['all', 'since_reset'], ['all'])) AS period,
        body->('/group_metrics/' || policy) AS own,
        coalesce(try_cast((own->'charge_count')::VARCHAR AS BIGINT), 0) AS charges,
        coalesce(try_cast((own->'emergency_count')::VARCHAR AS BIGINT), 0) AS emergencies,
        coalesce(try_cast((own->'car_count')::VARCHAR AS BIGINT), 0) AS cars,
        coalesce(try_cast((own->'avg_cost_eur')::VARCHAR AS DOUBLE), 0) AS cost,
        coalesce(try_cast((own->'avg_soc')::VARCHAR AS DOUBLE), 0) AS soc
    FROM (SELECT *, unnest(['heuristic', 'ai']) AS policy FROM statuses)
)
SELECT fleet_id, policy, period, sum(charges)::BIGINT AS charge_count,
    sum(emergencies)::BIGINT AS emergency_count, sum(cars)::BIGINT AS car_ticks,
    sum(cost * charges) AS total_cost_eur,
    if(charge_count = 0, 0, total_cost_eur / charge_count) AS avg_cost_eur,
    if(car_ticks = 0, 0, 100 * sum(soc * cars) / car_ticks) AS avg_soc_pct
FROM figures
GROUP BY fleet_id, policy, period
